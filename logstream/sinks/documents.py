"""Document-index sinks: JSON sources indexed in bulk, optionally under an id.

Without an id every delivery adds a document, so a replay doubles documents;
with an id built from the topic position a replay overwrites them.
``bulk_handler`` sends bulk requests of ``bulk_size`` actions through a client
made on each executor; ``table_handler`` records the same actions in a table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.functions.json_logs import is_json_object, parse_log_value
from logstream.functions.render import position_id
from logstream.streaming.jobs import latest_by_key, write_batch_folder

DEFAULT_INDEX = "startup_docs"


def documents(messages: DataFrame, index: str = DEFAULT_INDEX, with_id: bool = False) -> DataFrame:
    """(index, [id,] source) for each message that is exactly one JSON object.

    The source is the value as given; ``ts`` and the fields are not checked.
    """
    value = F.col("value")
    docs = messages.where(is_json_object(value, parse_log_value(value)))
    cols = [F.lit(index).alias("index")]
    if with_id:
        cols.append(position_id(F.col("kafka_partition"), F.col("kafka_offset")).alias("id"))
    cols.append(value.alias("source"))
    return docs.select(*cols)


def bulk_handler(client_factory: Callable[[], object], index: str = DEFAULT_INDEX,
                 with_id: bool = False, bulk_size: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that bulk-indexes the documents of each batch.

    The task fails, and Spark repeats it, if the reply reports an error for any document.
    """

    def send(client, actions: list[str]) -> None:
        reply = client.bulk("\n".join(actions) + "\n")
        if reply and reply["errors"]:
            raise RuntimeError(f"Documents were not indexed: {str(reply)[:500]}")

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        actions: list[str] = []
        for row in rows:
            meta = {"index": {"_index": row["index"]}}
            if with_id:
                meta["index"]["_id"] = row["id"]
            actions.append(json.dumps(meta))
            # A bulk request has one line for each source. Valid JSON has no raw line break in its strings.
            actions.append(re.sub(r"[\r\n]+", " ", row["source"]))
            if len(actions) >= 2 * bulk_size:
                send(client, actions)
                actions = []
        if actions:
            send(client, actions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        documents(batch, index, with_id).foreachPartition(write_partition)

    return handle


def table_handler(table: str, index: str = DEFAULT_INDEX,
                  with_id: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that records each batch's index actions in ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(documents(batch, index, with_id), table, batch_id)

    return handle


def read_index_table(spark: SparkSession, table: str, with_id: bool = False) -> DataFrame:
    """The index recorded by ``table_handler``: all documents, or the last one per id."""
    if with_id:
        return latest_by_key(spark, table, ["id"], ["index", "id", "source"])
    return spark.read.parquet(table).select("index", "source")
