"""Plain-text files that land in a folder, read as a stream of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logstream.streaming import jobs


def text_file_stream(spark: SparkSession, folder: str, partitions: Sequence[str] = (), files_per_trigger: int = 1000) -> DataFrame:
    """(value, file_path, and ``partitions``) of each line of the files in ``folder``, which may lie in subfolders.

    Only ``\\n`` ends a line. ``partitions`` are the names of subfolders called ``name=value``. A file must be whole when it
    appears in the folder, so write it elsewhere and move it in; later changes to it are not read.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("value", *partitions)])
    lines = (spark.readStream.schema(schema).option("lineSep", "\n").option("recursiveFileLookup", str(not partitions).lower())
             .option("maxFilesPerTrigger", files_per_trigger).text(folder))
    return lines.select("value", "_metadata.file_path", *partitions)


def load_text_files(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the lines of all files that have landed since the last run to a Parquet table, each file once."""
    return jobs.start(lines, "parquet", table, checkpoint)
