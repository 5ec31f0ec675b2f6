"""Pack tokenised documents into fixed windows by non-negative least squares over length combinations.

Documents are cut at every full window. How often the remaining lengths occur is a small histogram,
and the plan is made for it alone: combinations of a few lengths that fill a window exactly are listed, least squares
say how often to repeat each, and what rounding leaves is packed greedily. The documents then take
their places in the plan by their number among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from logstream.llm import tables

#: The token that ends a document.
END = 1
#: How the vocabulary splits text, and its one special token.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces of equal length are numbered in groups of about this many.
GROUP = 50_000
COMBINATIONS_EACH = 12
MOST_PIECES = 7


@lru_cache(maxsize=1)
def tokenizer(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(Path(ranks).stem, pat_str=PATTERN, mergeable_ranks=load_tiktoken_bpe(ranks), special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, ranks: str, window: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every document's full windows and its rest.

    ``ids_crc32`` is over the ids as little-endian 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode((text.as_py() or b"").decode("utf-8", "replace"), allowed_special="all"), END).astype("<u4")
                rows += [(doc_id, start, len(part := ids[start:start + window]), zlib.crc32(part), len(ids))
                         for start in range(0, len(ids), window)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def combinations(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Sets of two to MOST_PIECES lengths that fill a window exactly, some for every length that occurs.

    ``counts[length]`` has the histogram up to the window. The other lengths of a set are spread
    evenly over the histogram, and the last one is what is missing.
    """
    window = len(counts) - 1
    present = np.flatnonzero(counts[:window])
    if not len(present):
        return []
    share = np.cumsum(counts[present]) / counts[present].sum()
    found, step = set(), 0
    for first in present.tolist():
        for k in range(COMBINATIONS_EACH):
            lengths, rest = [first], window - first
            for _ in range(k % (MOST_PIECES - 1)):
                step += 1
                other = int(present[min(np.searchsorted(share, step * 0.6180339887 % 1), len(present) - 1)])
                if other < rest:
                    lengths.append(other)
                    rest -= other
            if counts[rest]:
                found.add(tuple(sorted((*lengths, rest), reverse=True)))
    return sorted(found)


def repeats(sets: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each set so that the lengths come closest to their counts, by non-negative least squares."""
    size = max(map(len, sets), default=1)
    lengths = np.array([[*one, *[0] * (size - len(one))] for one in sets], np.int64).reshape(-1, size)
    wanted = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    times = np.ones(len(sets))
    gain = wanted[lengths].sum(axis=1)
    for _ in range(rounds):  # multiplicative updates keep the numbers non-negative
        used = np.bincount(lengths.ravel(), np.repeat(times, size), len(counts))
        used[0] = 0
        times *= gain / np.maximum(used[lengths].sum(axis=1), 1e-12)
    return times


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times) that use up the histogram exactly; no set is longer than the window."""
    window = len(counts) - 1
    left = counts.astype(np.int64).copy()
    made = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    sets = combinations(left)
    times = repeats(sets, left)

    def use(lengths: tuple[int, ...], most: int) -> None:
        needed = Counter(lengths)
        n = min(most, *(int(left[length]) // k for length, k in needed.items()))
        if n > 0:
            made.append((lengths, n))
            for length, k in needed.items():
                left[length] -= n * k

    for k in np.argsort(-times, kind="stable"):
        use(sets[k], round(times[k]))
    while left.any():  # the longest with the longest that still fit
        lengths, rest = (), window
        while (fitting := np.flatnonzero(left[:rest + 1] > np.bincount(lengths, minlength=window + 1)[:rest + 1])).size:
            lengths += (int(fitting[-1]),)
            rest -= lengths[-1]
        use(lengths, int(left.max()))
    return made


def places(made: list[tuple[tuple[int, ...], int]], window: int) -> pd.DataFrame:
    """(length, first, sequence, offset): pieces of this length from number ``first`` on go to the
    sequences from ``sequence`` on, at ``offset``. Sorted by length and first."""
    rows, taken, sequence = [], np.zeros(window + 1, np.int64), 0
    for lengths, times in made:
        offset = 0
        for length in lengths:
            rows.append((length, int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def packed(docs: DataFrame, ranks: str, window: int = 2048) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence and its offset there.

    A document has its token ids and then an end token, so null and empty texts have one token. Repeated
    rows are packed as often as they occur, and null doc_ids stay null. Sequences are at most ``window``
    tokens and have no gaps. ``ranks`` is the path of a vocabulary that every executor can read.
    """
    pieces = tables.written(token_pieces(docs, ranks, window), "token-pieces")
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(window + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    where = places(plan(counts), window)

    # Number the pieces of a length: in groups, and the groups by the sizes of those before.
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(counts.sum()) // GROUP + 1))
    grouped = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = grouped.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "start"))).join(sizes, ["length", "group"]).select(
        *pieces.columns, (F.col("before") + F.col("number") - 1).alias("number"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = where.length.values * (1 << 48) + where["first"].values
        for batch in batches:
            row = where.iloc[np.searchsorted(starts, batch.length.values * (1 << 48) + batch.number.values, "right") - 1]
            yield batch.drop(columns="number").assign(
                sequence_id=row.sequence.values + batch.number.values - row["first"].values, offset=row.offset.values)

    return numbered.mapInPandas(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE ranks in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed(tables.read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary())
