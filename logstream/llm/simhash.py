"""Near-duplicate texts by SimHash fingerprints, found through the anchors of a covering code.

The anchors are the words of a Hamming code over the 64 fingerprint bits: numbering the bits 0 to
63, a fingerprint is an anchor if the numbers of its set bits XOR to 0. Every 64-bit word lies within
one bit of an anchor (the covering radius). Two fingerprints that differ in at most two bits have
a word between them that is one bit from either at most, and so both lie within two bits of that
word's anchor: covering radius plus the distance from the middle. Each fingerprint is therefore
copied to all anchors within two bits (33 at most), and compared with what else came to them. At most
2,081 different fingerprints fit within two bits of an anchor, however many texts share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstream.llm import tables
from logstream.llm.components import connected_components

SEED = 42
#: The largest number of differing bits that links two texts, set by the code's anchors.
MAX_DISTANCE = 2


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text in UTF-8.

    A-Z are lower-cased, words are what white space (space, U+0009 to U+000D) separates, and each
    run of ``shingle_words`` words is hashed with XXH64, repeats included. A text with fewer words
    is one shingle; one without words has fingerprint 0. A bit is set if it is in over half the hashes.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found]).tolist()
    ends = (ends - 1).tolist()[shingle_words - 1:] or [len(joined)]
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends)),
                         np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashed), 4096):
        bits = np.unpackbits(hashed[part:part + 4096].astype("<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashed), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp) of every row; fp is the fingerprint as a signed long. A null text has no words."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text")).mapInArrow(
        scored, "doc_id long, text_hash long, fp long")


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, fp, root, component_id) of every row; ``root`` is a fingerprint that only its group has."""
    each = tables.written(fingerprints(docs, shingle_words), "fingerprints")
    classes = tables.written(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(_links(classes))
    merged = classes.join(roots.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = tables.written(merged.join(
        merged.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
        .select("fp", "root", "component_id"), "fingerprint-components")
    return each.join(named, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs`` (doc_id, text; other columns are not read).

    Texts whose fingerprints differ in at most two bits are linked, and component_id is the smallest
    doc_id that links reach. Rows with a null doc_id take part, but never give a component its id; it
    is null where no row has one. Repeated rows stay repeated, and an empty table gives no rows.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id stays.

    All columns of ``docs`` are kept. Rows are told apart by doc_id and text, so different texts may share a doc_id
    or have none. A row with a null doc_id stays only where its group has no other.
    """
    def row_id(text_hash: Column) -> list[Column]:
        # Never null, so that the join and the removal of repeats deal out the texts once.
        doc_id = F.col("doc_id").cast("long")
        return [doc_id.isNull().alias("_unnamed"), F.coalesce(doc_id, F.lit(0)).alias("_id"), text_hash.alias("_hash")]

    key = ["_unnamed", "_id", "_hash"]
    rows = _grouped(docs, shingle_words).select("root", F.struct(*row_id(F.col("text_hash"))).alias("row"))
    counted = rows.groupBy("row").agg(F.min("root").alias("root"), F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("root").agg(F.min("row").alias("first"))
    # Few rows go or repeat, and so the texts can mostly stay where they are.
    marked = tables.written(counted.join(first, "root").where("row <> first or copies > 1").select(
        "row.*", (F.col("row") == F.col("first")).alias("stays")), "rows-to-drop")
    named = docs.select("*", *row_id(F.xxhash64("text")))
    once = named.join(marked.where("stays").drop("stays"), key, "left_semi").dropDuplicates(key)
    return named.join(marked.drop("stays"), key, "left_anti").unionByName(once).select(docs.columns)


def _links(classes: DataFrame) -> DataFrame:
    """(a, b) between fingerprints at most two bits apart, enough of them to connect each group.

    Fingerprints that meet at an anchor are linked through the words between them: two of them differ
    in two bits at most if, and only if, some word is within one bit of both. Each links to the
    smallest one around that word.
    """
    at_anchor, around_word = Window.partitionBy("anchor"), Window.partitionBy("anchor", "word")
    met = (
        classes.select("fp", F.explode(_anchors(F.col("fp"))).alias("anchor"))
        .withColumn("met", F.count(F.lit(1)).over(at_anchor)).where("met > 1")
    )
    words = met.select("fp", "anchor", F.explode(_words_between(F.col("fp"), F.col("anchor"))).alias("word"))
    return words.select(F.col("fp").alias("a"), F.min("fp").over(around_word).alias("b")).where("a <> b")


def _bit(number: int) -> int:
    """The long with this one bit set."""
    return 1 << number if number < 63 else -(1 << 63)


def _anchors(fp: Column) -> Column:
    """The code words within two bits of a fingerprint."""
    # Bit k of the syndrome is the parity of the set bits whose number has bit k.
    groups = [sum(_bit(n) for n in range(64) if n >> k & 1) for k in range(6)]
    syndrome = sum((F.bit_count(fp.bitwiseAND(F.lit(g))) % 2) * (1 << k) for k, g in enumerate(groups))
    # To reach a code word, flip bits whose numbers XOR to the syndrome.
    flips = F.array(*(F.array(*(F.lit(m) for m in sorted(_flips(s)))) for s in range(64)))
    return F.transform(F.get(flips, syndrome.cast("int")), lambda flip: fp.bitwiseXOR(flip))


def _flips(syndrome: int) -> set[int]:
    one_or_two = {_bit(n) ^ (_bit(n ^ syndrome)) for n in range(64) if syndrome}
    return one_or_two | {_bit(syndrome)} | ({0} if syndrome == 0 else set())


def _words_between(fp: Column, anchor: Column) -> Column:
    """The words within one bit of both the fingerprint and the anchor that it came to."""
    every = F.array(F.lit(0).cast("long"), *(F.lit(_bit(n)) for n in range(64)))
    return F.transform(
        F.filter(every, lambda flip: F.bit_count(fp.bitwiseXOR(anchor).bitwiseXOR(flip)) <= 1),
        lambda flip: anchor.bitwiseXOR(flip))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group of near duplicates."""
    found = near_duplicates(tables.read(spark, data_dir, "documents"), shingle_words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
