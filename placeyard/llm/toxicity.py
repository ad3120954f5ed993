"""Toxicity from confirmed examples and unlabelled text.

Nobody confirms that the rest of a corpus is clean, so the classifier learns from positive and
unlabelled rows: the risk of calling a text toxic is measured on unlabelled rows and corrected
by the share ``prior`` that toxic rows have among them; where the correction turns it negative, the step is taken
back. The model is logistic on the hashed distinct words of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Word buckets of the model.
BUCKETS = 1 << 18
# The learner sees about this many confirmed and this many unlabelled rows at most.
CONFIRMED_ROWS, UNLABELLED_ROWS = 5_000, 20_000
SHARES = 1 << 30
# A word counts when confirmed rows have it this many standard deviations more often than unlabelled ones.
LEAST_EXCESS = 3.0
EPOCHS, STEP = 200, 0.1
_TOKEN = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct lower-cased words; a text without any has none."""
    words = np.array(list(set(_TOKEN.findall((text or "").lower()))), dtype=object)
    if not len(words):
        return np.empty(0, np.int64)
    return np.unique(pd.util.hash_array(words, categorize=False) % np.uint64(BUCKETS)).astype(np.int64)


def train(docs: DataFrame, confirmed: DataFrame, unlabelled: DataFrame, prior: float) -> np.ndarray:
    """Weights of the word buckets, the last one the intercept.

    ``confirmed`` and ``unlabelled`` name rows of ``docs`` by doc_id. A table that names more
    than the learner takes gives a sample by hash of the doc_id, the same for every run.
    ``prior`` is the share of toxic texts among the unlabelled.
    """
    return fit([_sample(docs, confirmed, CONFIRMED_ROWS), _sample(docs, unlabelled, UNLABELLED_ROWS)], prior)


def _sample(docs: DataFrame, named: DataFrame, most: int) -> list[np.ndarray]:
    share = int(min(1, most / max(1, named.count())) * SHARES)
    chosen = named.select("doc_id").where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < share)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi")  # about ``most`` ids
    return [np.array(row[0], np.int64) for row in texts.select(_features("text")).toLocalIterator()]


@pandas_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def fit(samples: list[list[np.ndarray]], prior: float) -> np.ndarray:
    """Minimise the non-negative risk by full-batch Adam steps over the words that mark confirmed rows."""
    rows = [np.repeat(np.arange(len(sample)), [len(f) for f in sample]) for sample in samples]
    columns = [np.concatenate([np.empty(0, np.int64), *sample]) for sample in samples]
    weights, mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    weights[-1] = -1.0
    if not all(samples):
        return weights
    confirmed, unlabelled = (np.bincount(c, minlength=BUCKETS) for c in columns)
    expected = unlabelled * len(samples[0]) / len(samples[1])
    telling = (confirmed - expected) / np.sqrt(expected + 1) >= LEAST_EXCESS
    rows = [r[telling[c]] for r, c in zip(rows, columns)]
    columns = [c[telling[c]] for c in columns]
    for epoch in range(1, EPOCHS + 1):
        scores = [_sigmoid(np.bincount(r, weights[c], len(s)) + weights[-1]) for r, c, s in zip(rows, columns, samples)]
        confirmed, unlabelled = scores
        # Squared-sigmoid losses: (1 - s)^2 for label 1, s^2 for label 0.
        clean_risk = np.mean(unlabelled**2) - prior * np.mean(confirmed**2)
        slope = [p * (1 - p) for p in scores]
        if clean_risk >= 0:
            pulls = [
                prior * (-2 * (1 - confirmed) - 2 * confirmed) * slope[0] / len(confirmed),
                2 * unlabelled * slope[1] / len(unlabelled),
            ]
        else:
            pulls = [2 * prior * confirmed * slope[0] / len(confirmed), -2 * unlabelled * slope[1] / len(unlabelled)]
        gradient = sum(np.bincount(c, pull[r], BUCKETS + 1) for r, c, pull in zip(rows, columns, pulls))
        gradient[-1] = sum(pull.sum() for pull in pulls)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= STEP * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.999**epoch)) + 1e-6)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted) of every row: score from 0 to 1, predicted 1 from 0.5. Null counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        known = model.value
        return pd.Series(_sigmoid(np.array([known[features(text)].sum() + known[-1] for text in texts], float)))

    return docs.select("doc_id", scored("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
