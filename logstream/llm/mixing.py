"""Mix sources to target weights: rake token counts to marginals, then sample documents by calibrated probabilities."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables

DIMENSIONS = ("source", "lang", "topic")
#: Sampling rates that are tried, from taking everything to meeting every share.
RATES = 60
#: How far shares are evened out where no targets are given; 1 leaves them as they are.
POWER = 0.9


def with_topic(docs: DataFrame) -> DataFrame:
    """``docs`` with a coarse ``topic`` told from the form of the text, for tables that have none."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("topic", F.when(text.rlike("(?i)licen[sc]e"), "legal").when(text.contains("|"), "tables").when(
        text.rlike("[0-9@]"), "records").otherwise("prose"))


def token_estimate(text: str) -> Column:
    """About one token for four bytes of UTF-8, and one at least."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4 + 0.01).cast("double")


def tempered_targets(cells: DataFrame, power: float) -> dict[str, DataFrame]:
    """Target shares (value, target) for each dimension: token shares to a power below 1, which lifts small values."""
    def target(name: str) -> DataFrame:
        lifted = tables.written(cells.groupBy(F.col(name).alias("value")).agg(
            (F.sum("tokens") ** power).alias("lifted")), "mixing-targets")
        return lifted.select("value", (F.col("lifted") / lifted.agg(F.sum("lifted")).first()[0]).alias("target"))

    return {name: target(name) for name in DIMENSIONS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, max_sweeps: int = 20) -> DataFrame:
    """``cells`` (a column for each dimension, tokens) with the ``weight`` that fits all marginals.

    Iterative proportional fitting: each sweep scales the weights to the target shares of one
    dimension after the other, until no share is off by more than ``tolerance`` of itself. A value that has no target gets
    weight 0. Weights sum to 1.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    names = [name for name in cells.columns if name != "tokens"]
    cells = cells.withColumn("weight", F.col("tokens") / total)
    for _ in range(max_sweeps):
        off = F.lit(0.0)
        for name, target in targets.items():
            shares = cells.groupBy(name).agg(F.sum("weight").alias("share"))
            factors = shares.join(target.withColumnRenamed("value", name), name, "left").select(
                name, F.coalesce(F.try_divide("target", "share"), F.lit(0.0)).alias(f"{name}_factor"))
            cells = cells.join(factors, name).withColumn("weight", F.col("weight") * F.col(f"{name}_factor"))
            off = F.greatest(off, F.when(F.col("weight") > 0, F.abs(F.col(f"{name}_factor") - 1)).otherwise(0.0))
        cells = tables.written(cells.select(*names, "tokens", "weight", off.alias("off")), "mixing-weights")
        worst = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if worst is None or worst <= tolerance:
            break
    return cells


def sampling_rates(cells: DataFrame, tolerance: float = 0.05, least_share: float = 0.01) -> DataFrame:
    """``cells`` with the ``probability`` of taking a document, for the largest sample that still meets the raked shares.

    Probabilities are in proportion to weight over tokens, up to 1. The more is taken, the more cells give all they have and fall
    short. The rate is the highest of a scale of rates at which no value of a dimension is off its share by more than
    ``tolerance`` of it. Values with less than ``least_share`` don't count here: they may fall short, and are then taken whole.
    """
    ratio = F.try_divide("weight", "tokens")
    ends = cells.where("weight > 0").agg(F.min(1 / ratio).alias("all_met"), F.max(1 / ratio).alias("all_taken")).first()
    if ends.all_met is None:
        return cells.withColumn("probability", F.lit(0.0))
    scales = np.geomspace(ends.all_taken, ends.all_met, RATES).tolist()
    tried = cells.withColumn("scale", F.explode(F.array(*map(F.lit, scales)))).withColumn(
        "taken", F.least(F.lit(1.0), F.col("scale") * ratio) * F.col("tokens"))
    totals = tried.groupBy("scale").agg(F.sum("taken").alias("total"))
    off = []
    for name in set(DIMENSIONS) & set(cells.columns):
        shares = tried.groupBy("scale", name).agg(F.sum("taken").alias("taken"), F.sum("weight").alias("share")).where(
            F.col("share") >= least_share)
        off.append(shares.join(totals, "scale").select("scale", F.abs(F.col("taken") / F.col("total") / F.col("share") - 1).alias("off")))
    worst = {row.scale: row.off for row in functools.reduce(DataFrame.unionAll, off).groupBy("scale").agg(F.max("off").alias("off")).collect()}
    scale = next((scale for scale in scales if worst.get(scale, 0.0) <= tolerance), scales[-1])
    return cells.withColumn("probability", F.least(F.lit(1.0), F.lit(scale) * F.coalesce(ratio, F.lit(0.0))))


def _key(value: Column) -> Column:
    """A text that tells null from all values."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def given_targets(cells: DataFrame, targets: dict[str, dict[object, float]]) -> dict[str, DataFrame]:
    """Target shares (value, target) from weights per value. Values without rows are left out, and shares then sum to 1."""
    spark, found = cells.sparkSession, {}
    for name, weights in targets.items():
        rows = [(None if value is None else str(value), float(weight)) for value, weight in weights.items()]
        wanted = spark.createDataFrame(rows, "value string, weight double").select(_key(F.col("value")).alias("value"), "weight")
        wanted = wanted.join(cells.select(F.col(name).alias("value")).distinct(), "value", "left_semi")
        total = wanted.agg(F.sum("weight")).first()[0]
        found[name] = wanted.select("value", F.try_divide("weight", F.lit(total)).alias("target"))
    return found


def sampled(docs: DataFrame, targets: dict[str, dict[object, float]] | None = None, tolerance: float = 0.05, power: float = POWER,
            seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, lang, source, and topic if there is one) with ``tokens``, ``probability`` and ``kept``.

    ``targets`` gives weights per value for some of ``source``, ``lang`` and ``topic``, such as ``{"lang": {"en": 3, "de": 1}}``. The
    kept documents' tokens follow them within ``tolerance``, and documents with other values of these columns go. Without
    targets, the marginals of all three are those of the documents to ``power``, which lifts small values. As much is kept as the
    targets allow. A null value is a value like any other, and a null text counts as empty. Whether a document is kept follows
    from a hash of its doc_id and text, so repeated rows share their fate and a task that runs again decides alike. Columns of
    ``docs`` that are named like the new ones are replaced.
    """
    docs = docs.drop("tokens", "probability", "kept")
    plain = docs if "topic" in docs.columns else with_topic(docs)
    keyed = plain.select("*", *(_key(F.col(name)).alias(f"_{name}") for name in DIMENSIONS), token_estimate("text").alias("_tokens"))
    cells = tables.written(keyed.groupBy(*(F.col(f"_{name}").alias(name) for name in DIMENSIONS)).agg(
        F.sum("_tokens").alias("tokens")), "mixing-cells")
    shares = given_targets(cells, targets) if targets else tempered_targets(cells, power)
    rates = tables.written(sampling_rates(rake(cells, shares), tolerance), "mixing-rates").select(
        *(F.col(name).alias(f"_{name}") for name in DIMENSIONS), F.col("probability").alias("_probability"))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return keyed.join(rates, [f"_{name}" for name in DIMENSIONS]).select(
        *docs.columns, *(["topic"] if "topic" not in docs.columns else []),
        F.col("_tokens").cast("long").alias("tokens"), F.col("_probability").alias("probability"),
        (chance < F.col("_probability")).alias("kept"))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's estimated tokens, its probability under the target mix, and whether it is sampled."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return sampled(docs).drop("text")
