"""Cross-site boilerplate removal: lines that many sites share are taken out of the texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables

#: HyperLogLog sketches have 2 to the power of this many counters, for an error of about 3 %.
SKETCH_BITS = 10
#: The most shared lines whose hashes each task holds, at 8 bytes each.
MOST_HELD = 4_000_000
#: Estimates within this share of the threshold are replaced by exact counts.
DOUBT = 0.2


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, line, source) of every line that has a word; ``line`` is a hash of its words.

    Lines that differ in white space alone are equal.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines("text")).alias("at", "words"))
    return rows.where(F.col("words").rlike(r"\S")).select(
        "doc_id", "text_hash", "at", "source", _line_hash(F.col("words")).alias("line"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, tables.WORD_GAP, " ")))


def shared_lines(docs: DataFrame, min_sites: int = 8) -> DataFrame:
    """(line, sites) of the lines that stand on at least ``min_sites`` different sources.

    A sketch for each line hash counts its sources, merged task by task. Lines near the threshold are
    counted exactly. Rows without a source count for none.
    """
    lines = _line_rows(docs).where("source is not null").select("line", "source")
    estimates = tables.written(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - DOUBT)), "line-sites")
    in_doubt = F.col("sites") <= min_sites * (1 + DOUBT)
    exact = lines.join(estimates.where(in_doubt), "line", "left_semi").groupBy("line").agg(
        F.count_distinct("source").alias("sites")).where(F.col("sites") >= min_sites)
    return estimates.where(~in_doubt).unionByName(exact)


def _own_lines(found: DataFrame, min_sites: int) -> DataFrame:
    """(line, text_hash) of the lines that many sources share only because a whole text was copied to them.

    ``found`` has the rows of all shared lines. A text is a copy if it stands unchanged on ``min_sites`` sources or
    more. Its line is its own unless other texts have it on as many sources.
    """
    def on_many(rows: DataFrame, key: str) -> DataFrame:
        return rows.where("source is not null").select(key, "source").distinct().groupBy(key).count().where(
            F.col("count") >= min_sites).select(key)

    copied = tables.written(on_many(found, "text_hash"), "copied-texts")
    in_one = found.join(copied, "text_hash", "left_semi").groupBy("line").agg(
        F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last")).where("text_hash = last").drop("last")
    in_one = tables.written(in_one, "lines-of-copies")
    elsewhere = found.join(in_one.select("line"), "line", "left_semi").join(copied, "text_hash", "left_anti")
    return in_one.join(on_many(elsewhere, "line"), "line", "left_anti")


def without_boilerplate(docs: DataFrame, min_sites: int = 8, most_held: int = MOST_HELD) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number in ``n_removed``.

    Lines go whatever their share of the text, so a page of nothing but boilerplate ends up empty. A text copied whole to
    ``min_sites`` sources keeps the lines that only its copies share: whole copies are a matter for document deduplication.
    Null texts stay null, and rows with a null doc_id are left as they are. All other columns are kept, but for one named
    ``n_removed``.

    Up to ``most_held`` shared lines, every task holds their hashes and the texts stay where they are. Beyond that, the places of
    the lines are joined to the texts.
    """
    docs = docs.drop("n_removed")
    shared = tables.written(shared_lines(docs, min_sites), "shared-lines")
    found = tables.written(_line_rows(docs).join(shared, "line", "left_semi"), "shared-line-places")
    own = tables.written(_own_lines(found, min_sites), "own-lines")
    if max(shared.count(), own.count()) <= most_held:
        return _cut_in_place(docs, shared, own)
    return _cut_by_places(docs, found.join(own, ["line", "text_hash"], "left_anti"))


def _cut_in_place(docs: DataFrame, shared: DataFrame, own: DataFrame) -> DataFrame:
    """Take the lines in ``shared`` out of the texts, but for the pairs of line and text in ``own``."""
    spark, text_hash = docs.sparkSession, F.xxhash64("text")
    held = spark.sparkContext.broadcast([
        np.sort(hashes.toPandas().iloc[:, 0].to_numpy(np.int64))
        for hashes in (shared.select("line"), own.select(F.xxhash64("line", "text_hash")))])
    # Lines without a word have no hash, and neither has a row without doc_id.
    lines = F.when(F.col("doc_id").isNotNull(), F.transform(_lines("text"), lambda line: F.when(line.rlike(r"\S"), _line_hash(line))))
    hashed = docs.withColumn("_lines", lines).withColumn("_pairs", F.transform("_lines", lambda line: F.xxhash64(line, text_hash)))
    names = docs.columns
    at_text = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, pairs = batch.columns[-2:]
            known = lines.flatten().is_valid().to_numpy(zero_copy_only=False)
            goes = known & _is_in(lines.flatten().fill_null(0), held.value[0]) & ~_is_in(pairs.flatten(), held.value[1])
            ends = np.cumsum(pa.compute.list_value_length(lines).fill_null(0).to_numpy())
            removed = np.diff(np.concatenate([[0], np.cumsum(goes)])[np.concatenate([[0], ends])])
            texts = batch.column(at_text).to_pylist()
            for row in np.flatnonzero(removed):
                stays = ~goes[ends[row] - len(lines[row]):ends[row]]
                texts[row] = "\n".join(itertools.compress(texts[row].split("\n"), stays))
            columns = batch.columns[:-2]
            columns[at_text] = pa.array(texts, columns[at_text].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "n_removed"])

    return hashed.mapInArrow(cut, docs.withColumn("n_removed", F.lit(0).cast("long")).schema)


def _is_in(values: pa.Array, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ordered numbers."""
    numbers = values.to_numpy(zero_copy_only=False)
    if not len(ordered):
        return np.zeros(len(numbers), bool)
    return ordered[np.minimum(np.searchsorted(ordered, numbers), len(ordered) - 1)] == numbers


def _cut_by_places(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Take the lines at the places (doc_id, text_hash, at) out of the texts."""
    marked = boilerplate.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set("at").alias("_shared"))
    joined = docs.join(marked, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    split = joined.withColumn("_lines", F.when(F.col("_shared").isNotNull(), _lines("text")))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_shared")
    rest = split.withColumn("_rest", F.array_join(F.transform(places, lambda at: F.get("_lines", at)), "\n"))
    cut = F.col("_shared").isNotNull()
    return rest.select(
        *(F.when(cut, F.col("_rest")).otherwise(F.col("text")).alias("text") if name == "text" else F.col(name)
          for name in docs.columns),
        F.when(cut, F.size("_shared")).otherwise(0).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that eight or more sources share."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "text", "n_removed")
