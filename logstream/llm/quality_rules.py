"""Quality rules over length, symbol, stop-word and line ratios, as one projection without user functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables


class Rule(NamedTuple):
    """A document passes if ``low * of <= measure <= high * of``; both names are measures."""

    measure: str
    of: str
    low: float
    high: float


#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "den", "der", "die", "ein", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "de", "des", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "y",
)

MEASURES = {"one", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stop_words", "base_failed", "kept"}

#: Text without sentences or real words: rejected whatever else it has.
BASE_RULES = (
    Rule("n_words", "one", 50, float("inf")),
    Rule("n_repeat_words", "n_words", 0, 0.5),
)

#: The further rules, as shares of words or lines.
RULES = (
    Rule("word_chars", "n_words", 2, 14),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_stop_words", "n_words", 0.02, 1),
    Rule("n_dup_lines", "n_lines", 0, 0.6),
)


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of its text that rules name; a null text counts as empty.

    n_repeat_words counts the words inside three-word windows that occur twice or more in the text.
    Windows are compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "*",
        tables.words(text).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("_lines"),
    )
    window_starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    counted = split.select("*", F.sort_array(F.transform(window_starts, lambda word, i: F.struct(
        F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")
    ))).alias("_windows"))

    def repeats(window: Column, i: Column) -> Column:
        """Whether an equal window stands beside this one in the sorted order."""
        return (window["hash"] == F.get("_windows", i - 1)["hash"]) | (
            window["hash"] == F.get("_windows", i + 1)["hash"])

    stop_words = F.filter("_words", lambda word: word.isin(*STOP_WORDS))
    covered = F.flatten(F.transform(F.filter("_windows", repeats), lambda window: F.array(
        *(window["at"] + k for k in range(3)))))
    return counted.select(
        *docs.columns,
        # Always 1. Spark moves no filter on the verdict below a column that depends on the task, and so measures each text once.
        F.when(F.spark_partition_id() >= 0, 1).otherwise(0).alias("one"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, tables.WORD_GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.size(stop_words).cast("long").alias("n_stop_words"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """Whether a row of measures keeps every rule."""
    passed = F.lit(True)
    for rule in rules:
        value, of = F.col(rule.measure), F.col(rule.of)
        passed = passed & (value >= rule.low * of) & (value <= rule.high * of)
    return passed


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``, which is true if all rules pass.

    Texts that are null or have no words fail the base rules. Columns of ``docs`` that are named like a
    measure are replaced. Rows are judged one by one, so repeated rows get the same verdict.
    """
    plain = docs.drop(*(set(docs.columns) & MEASURES))
    return measures(plain).withColumn("base_failed", ~passes(BASE_RULES)).withColumn(
        "kept", ~F.col("base_failed") & passes(RULES))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the columns of ``docs``."""
    return measures(docs.select(F.struct("*").alias("_row"), "text")).where(passes(BASE_RULES + RULES)).select("_row.*")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether it passes the base rules and all rules."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept")
