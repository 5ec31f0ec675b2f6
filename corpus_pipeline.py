"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. Its result is written to the shared checkpoint folder and read again,
so a stage that fails can't harm those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import line_dedup, mixing, packing, quality_rules, simhash, tables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of the texts."""
    return line_dedup.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose three-word SimHash fingerprints differ in at most two bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target mix of sources, languages and topics."""
    return mixing.sampled(docs).where("kept").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return packing.packed(docs, packing.vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
