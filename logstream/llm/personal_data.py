"""Personal data in texts: strict patterns, and further spans that boosted trees pick among loose candidates.

Strict spans follow fixed rules for mail addresses, IP addresses, card numbers and phone numbers.
Generators with high recall also propose every token with an at-sign and every group of digits, with
and without blanks inside, so that candidates overlap. Boosted trees learn from the strict spans what
the format and the words before such data look like. They also see each phone number as it is written at home, without
its country code, and dates and other numbers that are none. They add candidates that are as likely to be personal data as
a threshold for each kind asks. Everything runs as column expressions over whole texts.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables
from logstream.llm.boosting import boost, log_odds, probabilities

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive loops keep the matcher from recursing or going back over long runs. For the same reason
# a mail address must start where a run of its characters does, or where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = (
    r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    # A letter right behind the digits is taken along: such a group is part of a word and is dropped.
    r"[+(]?[0-9](?:[().:/-]{0,2}+[0-9])++[A-Za-z]?",
    r"[+(]?[0-9](?:[ ().:/-]{0,2}+[0-9])++[A-Za-z]?",
)
FEATURES = ("kind", "digits", "groups", "dots", "plus", "cue")
#: Words that often stand before such data.
CUES = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|ip|host|server)\W{0,3}$"
#: (digits, groups, dots) of numbers that are no phone numbers: years, dates, times, amounts, order and book numbers, versions.
OTHER_NUMBERS = (
    (8, 2, 0), (8, 3, 0), (8, 3, 2), (12, 5, 0), (14, 6, 0), (7, 1, 0), (7, 2, 0), (7, 3, 2), (8, 1, 0), (9, 1, 0), (9, 3, 2), (10, 1, 0),
    (10, 4, 3), (10, 5, 0), (11, 1, 0), (11, 2, 1), (12, 1, 0), (12, 4, 3), (13, 1, 0), (13, 5, 0),
)
SPANS = "array<struct<start:int,kind:int,end:int>>"
MATCHES = "array<struct<start:int,end:int,found:string,before:string>>"
BLOCK = 500


class Detector(NamedTuple):
    """``least[kind]``: the log-odds from which a candidate is taken."""

    model: list
    least: list[float]


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, found, before) of the leftmost matches that don't overlap, in code points."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(between.alias("before"), found.alias("found"))
    none = F.array().cast(MATCHES)

    def last_end(done: Column) -> Column:
        return F.get(done, F.size(done) - 1)["end"]

    def placed(parts: Column) -> Column:
        # Each step copies the array that it adds to. Blocks keep these short in texts with very many matches.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")),
                             lambda k: F.slice(parts, k * BLOCK + 1, F.lit(BLOCK)))
        return F.flatten(F.aggregate(blocks, F.array().cast(f"array<{MATCHES}>"), add_block))

    def add_block(done: Column, block: Column) -> Column:
        def add(here: Column, part: Column) -> Column:
            start = F.coalesce(last_end(here), last_end(F.get(done, F.size(done) - 1)), F.lit(0)) + F.length(part["before"])
            return F.concat(here, F.array(F.struct(
                start.alias("start"), (start + F.length(part["found"])).alias("end"),
                part["found"].alias("found"), F.right(part["before"], F.lit(12)).alias("before"))))

        return F.concat(done, F.array(F.aggregate(block, none, add)))

    # As the one element of an array, the parts are found once and not again for each block.
    return F.when(text.rlike(pattern), F.filter(
        F.get(F.transform(F.array(parts), placed), 0), lambda x: x["found"].isNotNull())).otherwise(none)


def _digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]+", ""))


def _luhn(found: Column) -> Column:
    """Whether the digits of a card number have a right check digit."""
    right_first = F.reverse(F.regexp_replace(found, "[^0-9]+", ""))
    digits = F.split(right_first, "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d == "", 0).otherwise(d.cast("int"))) % 10 == 0


def _strict_spans(text: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    rules = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["found"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
        "card": lambda x: F.when(_digits(x["found"]).between(14, 19), _luhn(x["found"])).otherwise(False),
        "phone": lambda x: _digits(x["found"]).between(10, 15),
    }

    def spans(k: int, kind: str) -> Column:
        return F.transform(F.filter(_matches(text, STRICT[kind]), rules[kind]), lambda x: F.struct(
            x["start"].alias("start"), F.lit(k).alias("kind"), x["end"].alias("end")))

    return F.sort_array(F.concat(*(spans(k, kind) for k, kind in enumerate(KINDS))))


def _candidates(text: Column) -> Column:
    """(start, kind, end, features) of everything that the generators propose; the kind follows from the format."""
    def described(x: Column) -> Column:
        found, digits = x["found"], _digits(x["found"])
        dots = F.length(F.regexp_replace(found, r"[^.]+", ""))
        kind = F.when(found.contains("@"), 0).when((dots == 3) & ~found.rlike(r"[^0-9.]"), 1).when(digits >= 14, 2).otherwise(3)
        return F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"), F.struct(
            kind.alias("kind"), F.least(digits, F.lit(20)).alias("digits"),
            F.least(F.length(F.regexp_replace(found, "[^0-9]*+[0-9]++", "x")), F.lit(6)).alias("groups"),
            F.least(dots, F.lit(4)).alias("dots"), found.startswith("+").cast("int").alias("plus"),
            x["before"].rlike(CUES).cast("int").alias("cue")).alias("features"))

    every = F.concat(*(_matches(text, pattern) for pattern in CANDIDATES))
    wanted = F.filter(every, lambda x: x["found"].contains("@") | (
        (_digits(x["found"]) >= 7) & ~x["found"].rlike("[A-Za-z]$") & ~x["before"].rlike("[A-Za-z]$")))
    return F.array_distinct(F.transform(wanted, described))


def _overlaps(x: Column, y: Column) -> Column:
    return (x["start"] < y["end"]) & (y["start"] < x["end"])


def with_strict_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, strict) with the spans by fixed rules; a null text is empty."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return text.select("*", F.when(F.col("text").rlike("[0-9@]"), _strict_spans(F.col("text"))).otherwise(
        F.array().cast(SPANS)).alias("strict"))


def fit(docs: DataFrame, precision: float = 0.95) -> Detector:
    """Learn from all of ``docs`` which candidates are like strict spans of their kind.

    Each phone number counts once as it is and once without plus sign and country code. As many of each of OTHER_NUMBERS are
    set against these.

    The driver gets a count for each combination of features, of which there are at most some thousands.
    A kind's threshold is the lowest at which the share of strict spans among the candidates above it
    is ``precision``; a kind that never gets there adds nothing.
    """
    spans = with_strict_spans(docs).where(F.col("text").rlike("[0-9@]")).select(
        "strict", F.explode(_candidates(F.col("text"))).alias("x"))
    known = F.exists("strict", lambda y: (F.col("x.start") == y["start"]) & (y["kind"] == F.col("x.kind")))
    # Parts of a strict span are neither the one nor the other.
    seen = spans.select("x.features.*", known.cast("int").alias("known"), F.exists("strict", lambda y: _overlaps(F.col("x"), y)).alias(
        "inside")).where("known = 1 or not inside").groupBy(*FEATURES).agg(
        F.sum("known").alias("positive"), F.count("known").alias("total")).collect()
    counts = Counter()
    for *cell, positive, total in seen:
        counts[tuple(cell)] += np.array([positive, total])
        kind, digits, groups, dots, plus, cue = cell
        if KINDS[kind] == "phone" and plus and positive:
            counts[kind, digits - 1, groups - 1, dots, 0, cue] += np.array([positive, positive])
            for other in OTHER_NUMBERS:
                counts[kind, *other, 0, cue] += np.array([0, positive])
    counts = sorted((*cell, *numbers) for cell, numbers in counts.items())
    table = np.array(counts, dtype=np.int64).reshape(-1, len(FEATURES) + 2)
    cells, positive, total = table[:, :-2], table[:, -2], table[:, -1]
    model = boost(list(FEATURES), cells, positive, total)
    chance = probabilities(model, list(FEATURES), cells)
    least = []
    for kind in range(len(KINDS)):
        order = np.argsort(-chance, kind="stable")
        order = order[cells[order, 0] == kind]
        reached = np.flatnonzero(np.cumsum(positive[order]) >= precision * np.cumsum(total[order]))
        cut = np.clip(chance[order[reached[-1]]] - 1e-9, 1e-9, 1 - 1e-9) if len(reached) else 1.0
        least.append(float(np.log(cut / (1 - cut))) if cut < 1 else float("inf"))
    return Detector(model, least)


def detected(docs: DataFrame, detector: Detector) -> DataFrame:
    """(doc_id, strict, spans) of every row of ``docs``; only doc_id and text are read.

    Spans are (start, kind, end) in code points, the end exclusive and the kind a place in KINDS, in
    order. ``spans`` has the strict ones and the added candidates, which don't overlap strict ones.
    """
    least = F.array(*map(F.lit, detector.least))
    likely = F.filter("candidates", lambda x: (log_odds(detector.model, x["features"]) >= F.get(least, x["kind"])) & ~F.exists(
        "strict", lambda y: _overlaps(x, y)))
    added = F.transform(likely, lambda x: F.struct(x["start"], x["kind"], x["end"]))
    candidates = F.when(F.col("text").rlike("[0-9@]"), _candidates(F.col("text")))
    return with_strict_spans(docs).select("doc_id", "strict", candidates.alias("candidates")).select(
        "doc_id", "strict", F.coalesce(F.array_distinct(F.sort_array(F.concat("strict", added))), "strict").alias("spans"))


def _count(spans: str, k: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == k)).cast("long")


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's strict spans counted by kind and digested, and all spans as kind:start:end."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = detected(docs, fit(docs))
    counts = (_count("strict", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
