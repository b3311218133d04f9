"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams of its distinct words, word boundaries
included.  Each is scaled by its naive Bayes log-count ratio between toxic and
clean texts, and a logistic regression on the scaled features gives the score.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.sampling import bounded_sample
from lakeline.llm.words import Memo

DIMENSIONS = 1 << 18
_LETTERS = re.compile(r"\w+")


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of a whole text, punctuation aside."""
    return set(_LETTERS.findall(text.lower())) if text else set()


def word_features(word: str) -> list[int]:
    """Feature numbers of a word's n-grams of four characters, its ends marked."""
    padded = f" {word} "
    return [crc32(padded[i : i + 4].encode()) % DIMENSIONS for i in range(max(1, len(padded) - 3))]


def features(words: set[str]) -> bytes:
    """Feature numbers of all the words, as packed 32-bit integers."""
    return np.array([f for w in words for f in word_features(w)], "<u4").tobytes()


class Classifier(Memo):
    """Scores whole texts; as a mapping, gives what one word adds to the logit."""

    def __init__(self, weights: np.ndarray, bias: float):
        super().__init__()
        self.weights, self.bias = weights.tolist(), bias

    def compute(self, key: str) -> float:
        return sum(map(self.weights.__getitem__, word_features(key)))

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, 0 to 1; that of a text without words is the prior."""
        words = distinct_words(text)
        logit = self.bias + math.fsum(map(self.__getitem__, words)) / max(1, len(words)) ** 0.5
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def fit(texts: list[bytes], words: np.ndarray, toxic: np.ndarray, prior: float, passes: int = 4, rate: float = 0.5) -> Classifier:
    """Fit the classifier on the packed features, numbers of distinct words and labels of texts with words.

    ``prior`` is the share of toxic texts in the population, which the sample
    may not reflect.
    """
    known = [np.unique(np.frombuffer(t, "<u4"), return_counts=True) for t in texts]
    positive, negative = np.ones(DIMENSIONS), np.ones(DIMENSIONS)
    for (found, _), label in zip(known, toxic):
        (positive if label else negative)[found] += 1
    ratios = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    weights, squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-8)
    bias, bias_squares = 0.0, 1e-8
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            found, counts = known[i]
            scaled = ratios[found] * counts / words[i] ** 0.5
            logit = bias + weights[found] @ scaled
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))) - toxic[i]
            slope = error * scaled
            squares[found] += slope**2
            weights[found] -= rate * slope / np.sqrt(squares[found])
            bias_squares += error**2
            bias -= rate * error / bias_squares**0.5
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    shift = math.log(prior / (1 - prior)) - math.log(share / (1 - share))
    return Classifier(weights * ratios, bias + shift)


def train_classifier(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> Classifier:
    """Train on at most ``per_class`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null are ignored).
    Without any labelled text every document scores one half.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    sample = bounded_sample(labels.filter("toxic = 1"), per_class).unionAll(bounded_sample(labels.filter("toxic = 0"), per_class))

    @F.pandas_udf("features binary, words long")
    def pack(texts: pd.Series) -> pd.DataFrame:
        words = texts.map(distinct_words)
        return pd.DataFrame({"features": words.map(features), "words": words.map(len)})

    # The sample's size is bounded above, so each executor can hold it.
    packed = documents.join(F.broadcast(sample), "doc_id").select(pack(F.coalesce("text", F.lit(""))).alias("text"), "toxic")
    rows = packed.select("text.*", "toxic").filter("words > 0").collect()
    prior = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    return fit([bytes(r.features) for r in rows], np.array([r.words for r in rows]), np.array([r.toxic for r in rows]), prior)


def score_documents(documents: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of each whole text.

    One row per input row; a null text counts as empty.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    scored = documents.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
