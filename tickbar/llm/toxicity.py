"""Toxicity: a linear classifier on character n-grams, trained on labels.

A text's features are the distinct character n-grams it holds, hashed into a
fixed number of buckets.  Each is scaled by its naive Bayes log-count ratio,
the log of how much more often toxic texts hold it than others, and logistic
regression weighs the scaled features.  So an n-gram that only toxic texts
use speaks loudly from the start, and ordinary ones stay silent, however long
the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.words import LOWER

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5)             # in bytes of UTF-8
# The model is fitted in one task, on at most so many labelled documents.
TRAINING_ROWS = 6_000


def ngram_buckets(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, or those of them that are
    ``wanted`` (a flag per bucket).  White space of any kind and the ends of
    the text count as one blank."""
    data = LOWER[np.frombuffer(f" {' '.join((text or '').split())} ".encode(), dtype=np.uint8)].astype(np.uint32)
    seen, code = [], data
    for n in range(2, max(LENGTHS) + 1):
        code = code[:-1] * np.uint32(0x01000193) + data[n - 1:]
        if n in LENGTHS:
            buckets = code * np.uint32(0x9E3779B1) >> np.uint32(14)
            seen.append(buckets if wanted is None else buckets[wanted[buckets]])
    return np.unique(np.concatenate(seen))


def fit_weights(texts: list[str], toxic: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """The weight of each bucket, then the intercept.  With one class only,
    every text gets that class's smoothed share."""
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    weights = np.zeros(BUCKETS + 1, dtype=np.float32)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < toxic.sum() < len(toxic):
        return weights
    found = [ngram_buckets(t) for t in texts]
    doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
    bucket = np.concatenate(found)
    held = np.bincount(bucket, minlength=BUCKETS)
    held_toxic = np.bincount(bucket, weights=toxic[doc], minlength=BUCKETS)
    ratio = np.log((held_toxic + 1) / (toxic.sum() + 2)) - np.log(
        (held - held_toxic + 1) / (len(toxic) - toxic.sum() + 2))
    # Ratios that chance explains say nothing; without this, long texts would
    # add up thousands of them.
    error = np.sqrt(1 / (held_toxic + 1) + 1 / (held - held_toxic + 1))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 2 * error, 0)
    keep = ratio[bucket] != 0
    doc, bucket = doc[keep], bucket[keep]
    used, column = np.unique(bucket, return_inverse=True)
    scale = ratio[used]
    value = scale[column]
    slope, intercept = np.zeros(len(used)), float(weights[-1])
    first, second, at = np.zeros(len(used) + 1), np.zeros(len(used) + 1), 0
    for at in range(1, steps + 1):
        margin = np.bincount(doc, weights=value * slope[column], minlength=len(found)) + intercept
        miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        gradient = np.append(np.bincount(column, weights=value * miss[doc], minlength=len(used)) / len(found)
                             + penalty * slope, miss.mean())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = 0.05 * first / (1 - 0.9 ** at) / (np.sqrt(second / (1 - 0.99 ** at)) + 1e-8)
        slope -= move[:-1]
        intercept -= move[-1]
    weights[used] = slope * scale
    weights[-1] = intercept
    return weights


def score_texts(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """The probability, 0 to 1, that each text is toxic."""
    wanted = weights[:-1] != 0
    margins = np.array([weights[ngram_buckets(t, wanted)].sum(dtype=np.float64) for t in texts]) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` documents of ``labels`` (doc_id, toxic 0 or 1),
    chosen by a hash of the id, and return the weights.  Rows without a
    label or id don't count."""
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("double"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            toxic += batch["toxic"].to_pylist()
        weights = fit_weights(texts, np.array(toxic))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    # At most ``rows`` ids are sent to every task, and as many texts to one.
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    fitted = training.repartition(1).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else fit_weights([], np.zeros(0))  # no task without rows


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts get the
    score of a text that says nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch["text"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch["text"].to_pylist(), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """The third of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score all documents with a model trained on the labels not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return toxicity_scores(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
