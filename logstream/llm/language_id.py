"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables

#: N-grams of one to three characters share this many buckets.
BUCKET_BITS = 15
#: Texts are hashed in groups of about this many bytes, which bounds the memory of a task.
GROUP_BYTES = 2_000_000
#: The language of a text without letters.
UNDETERMINED = "und"


class Model(NamedTuple):
    """``log_chance[k, bucket]``: of an n-gram in language k. All languages are as likely beforehand."""

    languages: list[str]
    log_chance: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the lower-cased texts, and the number of the text that has it.

    ASCII characters other than letters count as blanks, and a run of blanks as one.
    """
    lowered = [text.lower() + " " for text in texts]
    char = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_of = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    blank = (char < 97) | (char > 122) & (char < 128)
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    char, text_of = np.where(blank, np.uint32(32), char)[keep], text_of[keep]
    gram, found, owners = np.zeros(len(char), np.uint32), [], []
    for n in range(1, 4):
        gram = (gram ^ char[n - 1:]) * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        whole = text_of[:len(gram)] == text_of[n - 1:]
        found.append(gram[whole] & np.uint32((1 << BUCKET_BITS) - 1))
        owners.append(text_of[:len(gram)][whole])
        gram = gram[:-1]
    return np.concatenate(found), np.concatenate(owners)


def score_texts(texts: list[str], model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    found, owners = ngram_buckets(texts)
    total = np.stack([np.bincount(owners, chance[found], len(texts)) for chance in model.log_chance])
    chance = np.exp(total - total.max(axis=0))
    best = total.argmax(axis=0)
    return [model.languages[k] for k in best], 1 / chance.sum(axis=0)


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about GROUP_BYTES, each with the place of its first."""
    start, size, texts = 0, 0, []
    for end, value in enumerate(column.to_pylist(), 1):
        texts.append((value or b"").decode("utf-8", "replace"))
        size += len(value or b"")
        if size >= GROUP_BYTES or end == len(column):
            yield start, texts
            start, size, texts = end, 0, []


def fit(docs: DataFrame) -> Model:
    """Learn from all rows of ``docs`` (text, lang) with a lang. The driver gets a count for each language and bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            codes, names = np.asarray(languages.indices), languages.dictionary
            for start, texts in _groups(batch.column(0)):
                found, owners = ngram_buckets(texts)
                cell, n = np.unique((codes[start:][owners] << BUCKET_BITS) + found.astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(cell >> BUCKET_BITS)), pa.array(cell & ((1 << BUCKET_BITS) - 1)), pa.array(n)],
                    ["lang", "bucket", "n"])

    counts = docs.where("lang is not null and text is not null").select(
        F.col("text").cast("binary"), "lang").mapInArrow(count, "lang string, bucket long, n long").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.lang for row in counts})
    place = {lang: k for k, lang in enumerate(languages)}
    seen = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    for row in counts:
        seen[place[row.lang], row.bucket] += row.n
    return Model(languages, np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32))


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``; only doc_id and text are read.

    A text that is null or has no letter is ``und`` with score 1, and so is every text if the model
    knows no language, with score 0. Repeated rows and rows with a null doc_id stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _groups(batch.column(1)):
                if shared.value.languages:
                    langs, scores = score_texts(texts, shared.value)
                else:
                    langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                for k, text in enumerate(texts):
                    if not any(map(str.isalpha, text)):
                        langs[k], scores[k] = UNDETERMINED, 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; those whose crc32(doc_id) leaves 2 when divided by 4 are held out of learning."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identified(docs, fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
