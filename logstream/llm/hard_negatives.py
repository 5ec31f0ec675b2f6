"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

The search follows Fagin's threshold algorithm. A block of candidates is sorted by every dimension. An anchor reads all lists
from the end that its component's sign favours, and scores each row that comes up by its whole vector. No unread row can
score more than the rows at the reading depth together, so reading ends once that sum falls below the last place of all that
is looked for. Vectors are scored as integers, so there are no rounding errors in ties.

Anchors meet the candidates in blocks: each task compares one block of either, and hands on no more than the best few rows
for each anchor and positive.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstream.llm import tables

#: Components are multiplied by this and rounded down.
SCALE = 256
#: The most candidates and anchors that one task compares, about.
BLOCK, ANCHORS = 16_384, 2_048
FIRST_DEPTH = 16


class Span(NamedTuple):
    """Scores that are looked for, both ends included."""

    low: float
    high: float


def integers(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled with zeros.

    Components are limited to what keeps a score within 64 bits. Numbers are kept as doubles where those hold every score.
    """
    filled = np.zeros((len(vectors), dimensions))
    for row, vector in zip(filled, vectors):
        row[:len(vector)] = vector
    limit = math.isqrt((2**63 - 1) // max(dimensions, 1)) // 2
    whole = np.clip(np.floor(filled * SCALE), -limit, limit)
    return whole if np.abs(whole).max(initial=0) ** 2 * dimensions < 2**53 else whole.astype(np.int64)


class Candidates:
    """Rows in the order of their ids, with a list for each dimension that sorts them by it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, spans: list[Span], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each span, (rows, scores) of the ``count`` best allowed rows with a score in it; ties go to the smaller id."""
        size, used = len(self.ids), np.flatnonzero(anchor)
        weights, unread = anchor[used], np.ones(size, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth = 0
        while True:
            # Twice as deep each time; without a component to go by, all rows score 0.
            upto = min(size, max(FIRST_DEPTH, 2 * depth)) if len(used) else size
            places = np.arange(depth, upto)[:, None]
            read = self.lists[np.where(weights > 0, size - 1 - places, places), used]
            came = np.zeros(size, bool)
            came[read if len(used) else slice(None)] = True
            new = np.flatnonzero(came & unread)
            unread[new] = False
            new = new[allowed[new]]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            found = [self._top(rows, scores, span, count) for span in spans]
            if upto == size:
                return found
            depth = upto
            threshold = self.vectors[read[-1], used] @ weights
            if all(threshold < (kept[-1] if len(kept) == count else span.low) for span, (_, kept) in zip(spans, found)):
                return found

    @staticmethod
    def _top(rows: np.ndarray, scores: np.ndarray, span: Span, count: int) -> tuple[np.ndarray, np.ndarray]:
        within = np.flatnonzero((scores >= span.low) & (scores <= span.high))
        if len(within) > count:
            last = -np.partition(-scores[within], count - 1)[count - 1]
            within = within[scores[within] >= last]
        first = within[np.lexsort((rows[within], -scores[within]))][:count]
        return rows[first], scores[first]


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    one = F.min(F.struct(F.col("label"), F.col("embedding"))).alias("row")
    return vectors.where("vec_id is not null and label is not null").where(finite).groupBy(
        F.col("vec_id").cast("long").alias("id")).agg(one).select("id", F.col("row.label").cast("long").alias("label"), "row.embedding")


def _search(rows: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(anchors, rows)`` for each block of anchors with each block of rows."""
    blocks = {"row_block": math.ceil(rows.count() / BLOCK), "anchor_block": math.ceil(anchors.count() / ANCHORS)}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        every: Column = F.explode(F.sequence(F.lit(1), F.lit(max(1, blocks[other]))))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(max(1, blocks[own]))).cast("int") + 1).withColumn(other, every)

    place = ["row_block", "anchor_block"]
    return dealt(anchors, "anchor_block", "row_block").groupBy(*place).cogroup(
        dealt(rows, "row_block", "anchor_block").groupBy(*place)).applyInPandas(compare, schema)


def _candidates(rows: pd.DataFrame, anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors, of one length and type."""
    both = pd.concat([rows.embedding, anchors.embedding])
    vectors = integers(both, int(both.map(len).max()))
    return vectors[:len(rows)], vectors[len(rows):]


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hard negatives of each anchor.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` tells the anchors by vec_id. A score is the inner product
    with the anchor, in whole numbers. An anchor's positives are the ``positives`` best other rows of its label. The hard
    negatives of a positive are the ``negatives`` best rows of other labels that score from ``least_percent`` percent of the
    positive's score up to all of it. Ties go to the smaller vec_id, and fewer are returned if there are no more.

    Rows take no part if their vec_id, label or vector is null, or any component is null or not finite. Of rows that share a
    vec_id, the first by label and vector counts. Missing components of shorter vectors are 0. An empty table gives no rows.
    """
    rows = tables.written(_usable(vectors), "candidate-vectors")
    anchors = rows.where(is_anchor)

    def find_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            row_vectors, anchor_vectors = _candidates(rows, anchors)
            labels = anchors.label.to_numpy()
            for label in np.unique(labels):
                own = (rows.label == label).to_numpy()
                if own.any():
                    same = Candidates(rows.id.to_numpy()[own], rows.label.to_numpy()[own], row_vectors[own])
                    for at in np.flatnonzero(labels == label):
                        anchor_id = anchors.id.iat[at]
                        (best, scores), = same.best(
                            anchor_vectors[at], same.ids != anchor_id, [Span(-np.inf, np.inf)], positives)
                        found.append(pd.DataFrame({"anchor_id": anchor_id, "positive_id": same.ids[best], "positive_score": scores}))
        return _joined(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = []
        if len(anchors) and len(rows):
            row_vectors, anchor_vectors = _candidates(rows, anchors)
            every = Candidates(rows.id.to_numpy(), rows.label.to_numpy(), row_vectors)
            for anchor, vector in zip(anchors.itertuples(), anchor_vectors):
                # A negative score has no room below it.
                wanted = [(x["positive_id"], x["positive_score"]) for x in anchor.positives if x["positive_score"] >= 0]
                spans = [Span(-(-least_percent * score // 100), score) for _, score in wanted]
                if spans:
                    for (positive_id, score), (best, scores) in zip(
                            wanted, every.best(vector, every.labels != anchor.label, spans, negatives)):
                        found.append(pd.DataFrame(dict(zip(names, (
                            anchor.id, positive_id, score, every.ids[best], scores)))))
        return _joined(found, names)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _search(rows, anchors, find_positives, "anchor_id long, positive_id long, positive_score long").withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= positives)
    paired = tables.written(anchors.join(
        near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
        "id"), "anchors-with-positives")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _search(rows, paired, find_negatives,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _joined(found: list[pd.DataFrame], names: list[str]) -> pd.DataFrame:
    return pd.concat([pd.DataFrame(columns=names, dtype="int64"), *found])[names].astype("int64")
