"""The fields that JSON messages carry, with their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstream.functions.json_logs import is_json_object, parse_log_value
from logstream.session import scratch_path

#: Allows a key to stand twice in an object; its last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _type(value: Column) -> Column:
    """string, number, boolean, null, object or array."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name == "VOID", "null").when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(name))
            .otherwise("number"))


def _parsed(messages: DataFrame, value: Column) -> DataFrame:
    """(message, path, repeats, value) of the messages that are one JSON object."""
    spark = messages.sparkSession
    before = spark.conf.get(REPEATED_KEYS, "false")
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        return messages.where(is_json_object(value, parse_log_value(value))).select(
            F.monotonically_increasing_id().alias("message"), F.lit("").alias("path"), F.lit(False).alias("repeats"),
            F.try_parse_json(value).alias("value"))
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def field_types(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """(path, type, messages) of every field in messages that are exactly one JSON object.

    A path is made of the keys that lead to a value, each after a ``/``; inside a key, ``~`` is written ``~0`` and ``/`` is
    written ``~1``. The elements of an array count under its own path. A message counts once for each path and type. Fields
    are listed level by level, and only what holds further fields is written for the next one.
    """
    spark = messages.sparkSession
    level, found = _parsed(messages, F.col(value_col)), []
    key = F.regexp_replace(F.regexp_replace("key", "~", "~0"), "/", "~1")
    while True:
        inner = level.select("message", F.col("path").alias("above"), "repeats", F.col("value").alias("outer")).lateralJoin(
            spark.tvf.variant_explode(F.col("outer").outer()))
        fields = inner.select(
            "message", F.when(F.col("key").isNull(), F.col("above")).otherwise(F.concat("above", F.lit("/"), key)).alias("path"),
            # Only below an array can a message have the same path twice.
            (F.col("repeats") | F.col("key").isNull()).alias("repeats"), "value", _type(F.col("value")).alias("type"))
        path = scratch_path(spark, "field-level")
        stored = fields.withColumn("value", F.when(F.col("type").isin("object", "array"), F.col("value")))
        stored.write.parquet(path)
        fields = spark.read.schema(stored.schema).parquet(path)
        found.append(fields.where("type <> 'array'"))
        level = fields.where("value is not null")
        if level.isEmpty():
            break
    every = found[0]
    for fields in found[1:]:
        every = every.unionByName(fields)
    once = every.where("repeats").select("message", "path", "type").distinct().unionByName(
        every.where("not repeats").select("message", "path", "type"))
    return once.groupBy("path", "type").agg(F.count(F.lit(1)).alias("messages"))
