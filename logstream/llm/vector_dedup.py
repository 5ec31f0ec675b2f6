"""Near-duplicate vectors through spherical-cap filters from random product codes.

A vector's halves (after a random rotation) are compared with a code of random directions each. A filter is a pair of
directions, one from each code, and its score is the sum of both products, so that a few hundred
directions give tens of thousands of filters. A vector's home is its best filter. It also visits every filter
whose score comes within ``slack`` of its best; those are listed without looking at the rest. Near
vectors have near scores, so one visits the other's home. Visitors are compared with residents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstream.llm import tables
from logstream.llm.components import connected_components

#: The most vectors of a side that one comparison holds. Fuller filters are split into blocks.
BLOCK = 2000


class Filters(NamedTuple):
    """``left`` and ``right``: the directions of both codes, each spread over the whole vector."""

    left: np.ndarray
    right: np.ndarray
    slack: float

    def lags(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each direction of both codes is behind the vector's best."""
        products = unit @ self.left.T, unit @ self.right.T
        return tuple(p.max(axis=1, keepdims=True) - p for p in products)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, filter, whether it is its home) of everything that the vectors visit."""
        left, right = self.lags(unit)
        row, i = np.nonzero(left <= self.slack)
        other, j = np.nonzero(right <= self.slack)
        counts = np.bincount(other, minlength=len(unit))
        # Pair each direction of the left code with all near ones of the right code of the same vector.
        n = counts[row]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row, i = np.repeat(row, n), np.repeat(i, n)
        j = j[(np.cumsum(counts) - counts)[row] + nth]
        lag = left[row, i] + right[row, j]
        within = lag <= self.slack
        return row[within], (i * len(self.right) + j)[within], (lag == 0)[within]


@lru_cache(maxsize=8)
def random_filters(dimensions: int, directions: int, slack: float) -> Filters:
    """The same filters in every task, from a fixed seed."""
    rng = np.random.default_rng(7)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    codes = []
    for part in (rotation[:(dimensions + 1) // 2], rotation[dimensions // 2:]):
        code = rng.normal(size=(directions, len(part)))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) @ part)
    return Filters(*codes, slack)


def _unit(raw: pd.Series) -> np.ndarray:
    """Vectors of one length, in double precision and scaled to length 1."""
    vectors = np.stack([np.asarray(x, np.float64) for x in raw])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare(group: pd.DataFrame, filters: Filters, least: float) -> pd.DataFrame:
    """Links between the residents and the visitors of a filter, or of a block of it.

    In each row (a, b, n), a has n more links, and a and b are connected. Every link counts once for
    each end: for the resident here, and for the visitor in its own home, or here if the resident
    doesn't visit that home.
    """
    homes, guests = group[group.resident], group[group.visitor]
    if not len(homes) or not len(guests):
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    x, y = _unit(homes.embedding), _unit(guests.embedding)
    near = (x @ y.T >= least) & (homes.id.values[:, None] != guests.id.values)
    r, v = np.nonzero(near)
    left, right = filters.lags(x)
    i, j = np.divmod(guests.home.values[v], len(filters.right))
    alone = left[r, i] + right[r, j] > filters.slack
    counts = [pd.DataFrame({"a": ids, "b": ids, "n": n.astype("int64")})[n > 0] for ids, n in (
        (homes.id.values, np.bincount(r, guests.copies.values[v], len(x))),
        (guests.id.values, np.bincount(v[alone], homes.copies.values[r[alone]], len(y))))]
    tree = pd.DataFrame(list(_forest(near, homes.id.values, guests.id.values)), columns=["a", "b"], dtype="int64")
    return pd.concat([*counts, tree.assign(n=0)])


def _forest(near: np.ndarray, residents: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect what ``near`` connects, at most one for each vector and side."""
    rows_left, columns_left = near.any(axis=1), near.any(axis=0)
    while rows_left.any():
        rows = [int(rows_left.argmax())]
        start = residents[rows[0]]
        rows_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            rows = np.flatnonzero(near[:, columns].any(axis=1) & rows_left)
            rows_left[rows] = False
            yield from ((start, other) for other in (*visitors[columns], *residents[rows]))


def near_duplicates(vectors: DataFrame, least: float = 0.98, slack: float = 0.14) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and length are linked at a cosine of ``least`` or more. A vector that is null,
    empty or zero, or has a null or non-finite component, links with nothing, and neither do those with
    a null label or vec_id. n_links is the number of other rows that a row is linked to, and component_id the smallest
    vec_id that links reach. No pair below ``least`` is linked. Some above it may be missed; a larger ``slack``
    misses fewer and costs more. Equal vectors are compared once, whatever their number.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where("vec_id is not null and label is not null").where(
        finite & F.exists("embedding", lambda x: x != 0))
    classes = tables.written(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("id"), F.count("vec_id").alias("copies")), "vector-classes")
    # About as many filters as keep the vectors in each one few at any size.
    directions = max(4, math.ceil(math.sqrt(classes.count() / 150)))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch.embedding.map(len)):
                row, where, home = random_filters(length, directions, slack).visits(_unit(part.embedding))
                homes = np.zeros(len(part), np.int64)
                homes[row[home]] = where[home]
                yield part.iloc[row].assign(length=length, filter=where, home=homes[row], resident=homes[row] == where)

    added = StructType().add("length", "long").add("filter", "long").add("home", "long").add("resident", "boolean")
    visits = tables.written(
        classes.mapInPandas(visit, StructType([*classes.schema.fields, *added.fields])), "filter-visits")
    links = tables.written(_in_blocks(visits).groupBy("label", "length", "filter", "block").applyInPandas(
        lambda key, group: compare(group, random_filters(key[1], directions, slack), least),
        "a long, b long, n long"), "vector-links")

    roots = connected_components(links.where("a <> b"))
    named = classes.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left").join(
        roots.toDF("id", "root"), "id", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    rows = vectors.select("vec_id", "label", "embedding")
    linked = rows.where("vec_id is not null").join(named, ["label", "embedding"], "left").unionByName(
        rows.where("vec_id is null"), allowMissingColumns=True)
    result = linked.select(
        F.col("vec_id").cast("long"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _in_blocks(visits: DataFrame) -> DataFrame:
    """Filters with a resident and another visitor, in blocks of about BLOCK of each.

    Every resident meets every visitor in one block.
    """
    place = ["label", "length", "filter"]
    sizes = visits.groupBy(*place).agg(
        F.count("id").alias("visitors"), F.count_if("resident").alias("residents")
    ).where("visitors > 1 and residents > 0").select(
        *place, *(F.ceil(F.col(side) / BLOCK).cast("int").alias(side) for side in ("visitors", "residents")))

    def own(side: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(side)).cast("int")

    as_visitor = F.transform(F.sequence(F.lit(1), "residents"), lambda i: F.struct(
        (i - 1).alias("residents"), own("visitors").alias("visitors")))
    as_resident = F.transform(F.sequence(F.lit(1), "visitors"), lambda i: F.struct(
        own("residents").alias("residents"), (i - 1).alias("visitors")))
    blocks = F.when(F.col("resident"), F.array_union(as_visitor, as_resident)).otherwise(as_visitor)
    return visits.join(sizes, place).withColumn("block", F.explode(blocks)).withColumn(
        "resident", F.col("resident") & (F.col("block.residents") == own("residents"))).withColumn(
        "visitor", F.col("block.visitors") == own("visitors"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group, by a cosine of 0.98 or more within its label."""
    return near_duplicates(tables.read(spark, data_dir, "embeddings"))
