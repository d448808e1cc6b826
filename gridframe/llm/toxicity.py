"""Toxicity of texts: a linear classifier over character n-grams with naive Bayes scaling.

A feature is an n-gram of bytes (4, 6 or 8, A-Z lower-cased, white space as spaces) that a text holds at least once, scaled
by its log-count ratio: the log of how much more often toxic texts hold it than others.  A
logistic regression on the scaled features gives the score.  It is fitted on a bounded random
sample of the labelled texts, from which the n-grams with the strongest ratios are taken.

Defined cases: null and empty texts hold no n-gram and get the score of the intercept.  Equal
texts get equal scores.  If the labelled texts are all of one class, or there are none, every
text gets the share of toxic texts, or 0.  Labels without a value are ignored; a document with
several labels is toxic if any says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents
from gridframe.sources.tables import read_table

ORDERS = (4, 6, 8)
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
FILTER_BITS = 20


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The codes of a text's n-grams, one array per order; a code is the n-gram's bytes."""
    folded = (text or "").encode("utf-8", "surrogatepass").lower().translate(BLANKS)
    raw = np.frombuffer(b" " + folded + b" ", np.uint8).astype(np.uint64)
    codes = raw
    for n in range(2, ORDERS[-1] + 1):
        codes = (codes[:-1] << np.uint64(8)) | raw[n - 1 :]
        if n in ORDERS:
            yield codes


def slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """A table slot for each code, by multiplicative hashing."""
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


@dataclass
class ToxicityModel:
    codes: np.ndarray  # sorted
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[slots(self.codes, FILTER_BITS)] = True

    def features(self, text: str | None) -> np.ndarray:
        """Positions of the model's n-grams that a text holds."""
        found = [codes[self.filter[slots(codes, FILTER_BITS)]] for codes in ngrams(text)]
        found = np.unique(np.concatenate(found))
        at = np.minimum(np.searchsorted(self.codes, found), len(self.codes) - 1)
        return at[self.codes[at] == found] if len(self.codes) else at[:0]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[self.features(text)].sum()))))


def log_count_ratios(texts: list[str], toxic: np.ndarray, max_features: int, min_texts: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with the strongest ratios, sorted, and their ratios."""
    bits = 22
    counts = np.zeros((2, 1 << bits), np.int32)
    for text, label in zip(texts, toxic):
        for codes in ngrams(text):
            counts[int(label), np.unique(slots(codes, bits))] += 1
    ratio = np.log((counts[1] + 1) / (toxic.sum() + 2)) - np.log((counts[0] + 1) / ((~toxic).sum() + 2))
    strength = np.where(counts.sum(axis=0) >= min_texts, np.abs(ratio) * np.sqrt(counts.sum(axis=0)), 0)
    strongest = np.argpartition(-strength, max_features)[:max_features]
    chosen = np.zeros(1 << bits, bool)
    chosen[strongest[strength[strongest] > 0]] = True
    kept: set[int] = set()
    for text, label in zip(texts, toxic):
        if label:
            for codes in ngrams(text):
                kept.update(codes[chosen[slots(codes, bits)]].tolist())
    codes = np.array(sorted(kept), np.uint64)
    return codes, ratio[slots(codes, bits)]


def fit(texts: list[str], toxic: np.ndarray, max_features: int = 8_000, steps: int = 500, decay: float = 1e-3) -> ToxicityModel:
    """Logistic regression on scaled n-grams, by gradient steps with momentum."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    none = np.zeros(0)
    if share in (0.0, 1.0):
        return ToxicityModel(none.astype(np.uint64), none, np.inf if share else -np.inf)
    codes, ratios = log_count_ratios(texts, toxic, max_features)
    model = ToxicityModel(codes, np.zeros(len(codes)), float(np.log(share / (1 - share))))
    held = [model.features(text) for text in texts]
    rows, columns = np.repeat(np.arange(len(held)), [len(f) for f in held]), np.concatenate(held)
    scaled = ratios[columns]
    norm = np.sqrt(np.bincount(rows, scaled**2, len(held)).max()) or 1.0
    weights, speed, intercept, push = np.zeros(len(codes)), np.zeros(len(codes)), model.intercept, 0.0
    for _ in range(steps):
        margin = intercept + np.bincount(rows, weights[columns] * scaled, len(held))
        error = (1 / (1 + np.exp(-margin)) - toxic) / len(held)
        gradient = np.bincount(columns, error[rows] * scaled, len(codes)) + decay * weights / len(held)
        speed = 0.9 * speed - 40 / norm**2 * gradient
        push = 0.9 * push - error.sum()
        weights, intercept = weights + speed, intercept + push
    return ToxicityModel(codes, weights * ratios, float(intercept))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 16_000, max_training_bytes: int = 256_000_000
) -> ToxicityModel:
    """Fit on random rows of ``docs`` with a label: about so many documents and bytes of text, or all if fewer."""
    toxic = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(toxic, "doc_id")
    labelled = sizes.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    share = min(1.0, max_training_docs / max(1, labelled.n), max_training_bytes / max(1, labelled.size))
    rows = docs.select("doc_id", "text").join(toxic.sample(share, seed=3), "doc_id").orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy() > 0)


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(text) for text in batch], dtype="float64")

    return scored(text)


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every stored document, learned from those not held out."""
    docs = documents(spark, root)
    model = learn_toxicity(docs.where(~held_out()), read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_of(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
