"""Every streaming job on a short recording, against an independent DuckDB statement of its result.

The recording is cut from the recorded tables around the minute and the landing file after which
the resuming jobs stop, so that they stop in its midst.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bags import diff
from conftest import data_root
from logstream.plans import  streams


@pytest.fixture(scope="module")
def recording(spark, tmp_path_factory):
    """Three minutes of messages, ten landing files of event lines and a few notes."""
    target = str(tmp_path_factory.mktemp("recording"))
    parts = {
        "odd/startup_messages": F.date_format("arrival_ts", "HHmm").isin("0959", "1000", "1001"),
        "sf0.1/event_lines": F.col("batch_no").between(716, 725),
        "odd/text_lines": F.col("line_id") % 10 == 0,
    }
    for table, part in parts.items():
        name = os.path.basename(table)
        rows = spark.read.parquet(f"{data_root()}/{table}.parquet").where(part)
        pq.write_table(rows.toArrow(), f"{target}/{name}.parquet")
    return target


def test_topic_values_keep_tombstones_and_mend_broken_text(spark):
    from logstream.sinks.topics import message_values

    records = spark.createDataFrame([(b"k", bytearray("é {".encode())), (None, None), (None, bytearray(b"a\xc3"))],
                                    "msg_key binary, value binary")
    assert [row.value for row in message_values(records).collect()] == ["é {", None, "a�"]


def test_batches_of_a_small_table_are_landed_by_several_tasks(spark, scratch_dir):
    from logstream.sources import landing

    assert landing.land_batches(spark.range(40), F.col("id") % 20, f"{scratch_dir}/landing") == 20
    files = [name for _, _, names in os.walk(f"{scratch_dir}/landing") for name in names if name.startswith("part-")]
    assert len(files) == 20 and len({name.split("-")[1] for name in files}) > 1


def test_source_log_on_a_local_disk_has_no_checksum_files(spark, recording):
    replay = streams.startup_replay(spark, recording, "source-log")
    before = spark.conf.get("fs.file.impl", None)
    streams.run_phases(replay, lambda stream: [streams.jobs.start(stream, "noop", None, replay.path("ck"))])
    assert sorted(os.listdir(f"{replay.path('ck')}/sources/0")) == ["0", "1", "2"]
    assert spark.conf.get("fs.file.impl", None) == before
