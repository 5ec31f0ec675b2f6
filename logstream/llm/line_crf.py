"""Quality classifier: a linear-chain conditional random field over the lines of a text.

Each line is good or bad. The field sees simple ratios of the line and of the lines beside it, and how
labels follow each other. The probability that a line is good comes from the forward-backward
algorithm, and the mean over the lines, weighted by their length, is the quality of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables

#: Bytes whose share of a line is a feature. Bytes over 127 are parts of letters of other alphabets.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>{}[]\\^~=_@",
    b"|",
    b"!?",
    b".,;:'\"()-",
    b" \t\r\x0b\x0c",
)
OWN = len(BYTE_CLASSES) + 4
FEATURES = 3 * OWN + 1
#: Texts are scored in groups of about this many bytes, which bounds the memory of a task.
GROUP_BYTES = 4_000_000


class Model(NamedTuple):
    """``weights``: a line's score for good over bad. ``follow[a, b]``: the score of label b after a.
    ``scale`` and ``shift`` calibrate the log-odds of a text's quality."""

    weights: np.ndarray
    follow: np.ndarray
    scale: float
    shift: float


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and the number of lines of each text.

    A text has one line more than line feeds, so an empty text has one, empty line.
    """
    n_lines = np.array([t.count(b"\n") + 1 for t in texts])
    blob = b"\n".join(texts) + b"\n"
    data = np.frombuffer(blob, np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    own = np.zeros((len(ends), OWN))
    for k, chars in enumerate(BYTE_CLASSES):
        member = np.zeros(256, np.uint8)
        member[list(chars)] = 1
        own[:, k] = np.add.reduceat(member[data], starts, dtype=np.int64) / np.maximum(lengths, 1)
    for i, line in enumerate(blob.split(b"\n")[:-1]):
        words = line.split()
        if words:
            own[i, -4] = 1 - len(set(words)) / len(words)
            own[i, -3] = min(lengths[i] / len(words), 30) / 10
    own[:, -2] = np.log1p(lengths) / 5
    own[:, -1] = lengths == 0
    first, last = np.cumsum(n_lines) - n_lines, np.cumsum(n_lines) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lengths, n_lines


def chances(scores: np.ndarray, n_lines: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and for each pair of labels how often it is expected to follow.

    ``scores``: the lines' scores for good over bad, text after text. All texts advance together, one
    line in each step.
    """
    order = np.argsort(-n_lines, kind="stable")
    first = (np.cumsum(n_lines) - n_lines)[order]
    sizes = n_lines[order]
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0])]
    own = np.exp(np.stack([np.zeros(len(scores)), np.clip(scores, -30, 30)], axis=1))
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(follow)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = own[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        rest = own[at] * behind[at]
        both = ahead[at - 1][:, :, None] * step * rest[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = rest @ step.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


def text_log_odds(good: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Log-odds of the texts' length-weighted mean P(good)."""
    starts = np.cumsum(n_lines) - n_lines
    mean = np.add.reduceat(good * (lengths + 1), starts) / np.add.reduceat(lengths + 1.0, starts)
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def train(features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray, quality: np.ndarray,
          rounds: int = 3, steps: int = 80) -> Model:
    """Fit the field to texts of known quality (0 or 1).

    Lines have no labels of their own, so at first they take their text's. In the later rounds, lines
    of bad texts that look good are taken as good, but for the worst line of each.
    """
    text_of = np.repeat(np.arange(len(n_lines)), n_lines)
    starts = np.cumsum(n_lines) - n_lines
    labels = quality[text_of].astype(int)
    inside = np.ones(len(labels), bool)
    inside[starts] = False
    model = Model(np.zeros(features.shape[1]), np.zeros((2, 2)), 1.0, 0.0)
    value = np.zeros(features.shape[1] + 4)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[np.flatnonzero(inside) - 1], labels[inside]), 1)
        mean, spread = np.zeros_like(value), np.zeros_like(value)
        for step in range(1, steps + 1):  # Adam on the log-likelihood
            good, pairs = chances(features @ value[4:], n_lines, value[:4].reshape(2, 2))
            slope = np.concatenate([(pairs - seen).ravel(), features.T @ (good - labels)]) / len(labels) + 1e-4 * value
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            value = value - 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        good, _ = chances(features @ value[4:], n_lines, value[:4].reshape(2, 2))
        worst = good <= np.minimum.reduceat(good, starts)[text_of]
        labels = np.where(quality[text_of] == 1, 1, (good > 0.5) & ~worst).astype(int)
    log_odds = text_log_odds(good, lengths, n_lines)
    scale, shift = 1.0, 0.0
    for _ in range(2000):  # Platt scaling; both classes weigh the same
        p = 1 / (1 + np.exp(-np.clip(scale * log_odds + shift, -30, 30)))
        off = (p - quality) * np.where(quality == 1, 0.5 / max(quality.sum(), 1), 0.5 / max((1 - quality).sum(), 1))
        scale, shift = max(scale - 0.5 * (off * log_odds).sum(), 0.05), shift - 0.5 * off.sum()
    return model._replace(weights=value[4:], follow=value[:4].reshape(2, 2), scale=scale, shift=shift)


def score_texts(texts: list[bytes], model: Model) -> np.ndarray:
    """The quality of each text, from 0 to 1."""
    features, lengths, n_lines = line_features(texts)
    good, _ = chances(features @ model.weights, n_lines, model.follow)
    return 1 / (1 + np.exp(-np.clip(model.scale * text_log_odds(good, lengths, n_lines) + model.shift, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_bytes: int = 20_000) -> Model:
    """Train on a bounded sample of labelled documents, picked by a hash of doc_id.

    ``labels`` (doc_id, quality) may hold repeats and nulls; only 0 and 1 count. Of the at most
    ``max_documents`` picked texts, those over ``max_bytes`` bytes are left out. Without any, every
    score is 0.5.
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id")).limit(max_documents)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(
        F.octet_length("text") <= max_bytes)
    sample = texts.join(F.broadcast(picked), "doc_id").select("text", "quality").collect()
    if not sample:
        return Model(np.zeros(FEATURES), np.zeros((2, 2)), 1.0, 0.0)
    features, lengths, n_lines = line_features([bytes(row.text) for row in sample])
    return train(features, lengths, n_lines, np.array([row.quality for row in sample]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; only doc_id and text are read.

    Null and empty texts are one empty line and get its score. Texts are scored whole; repeated rows
    and rows with a null doc_id keep their rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or b"" for value in batch.column(1).to_pylist()]
            scores, start, size = [], 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= GROUP_BYTES or end == len(texts):
                    scores.append(score_texts(texts[start:end], model))
                    start, size = end, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those whose crc32(doc_id) leaves 1 when divided by 3 are held out of training."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = tables.read(spark, data_dir, "labels").where(~held_out)
    return scored(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
