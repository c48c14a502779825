"""Score text quality with histogram gradient-boosted trees over statistics of each whole text.

Trees are complete and stored as flat arrays, so a batch walks one level of a tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.llm.quality_rules import measure

BINS = 32
DEPTH = 4


def statistics(text: str | None) -> list[float]:
    """Length, word, line, symbol, case and repetition statistics; all zero for an empty text."""
    text = text or ""
    n, chars, symbols, dup, repeated, lines = measure(text)
    raw = text.encode("utf-8", "surrogatepass")
    at = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, size = max(n, 1), max(len(raw), 1)
    return [np.log1p(n), chars / words, symbols / words, dup / max(lines, 1), repeated / words, n / max(lines, 1),
            len(set(raw.split())) / words, at[65:91].sum() / size, at[48:58].sum() / size, at[33] / words,
            at[124] / words, at[46] / words, at[44] / words, at[128:].sum() / size, at[97:123].sum() / size]


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2) -> dict:
    """Boosted trees for labels 0/1: features, thresholds and leaf values as arrays."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], 1)
    prior = np.clip(y.mean(), 0.01, 0.99)
    start = np.log(prior / (1 - prior))
    score = np.full(len(y), start)
    feature, cut = np.zeros((2, rounds, 2**DEPTH - 1), np.int64)
    leaf = np.zeros((rounds, 2**DEPTH))
    for t in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            k, first = 2**depth, 2**depth - 1
            best = np.full(k, -1.0)
            for f in range(x.shape[1]):
                key = node * BINS + binned[:, f]
                a, b = (np.bincount(key, w, k * BINS).reshape(k, BINS).cumsum(1) for w in (g, h))
                gain = a**2 / (b + 1) + (a[:, -1:] - a) ** 2 / (b[:, -1:] - b + 1)
                gain[:, -1] = -1
                top = gain.argmax(1)
                value = gain[np.arange(k), top]
                better = value > best
                feature[t, first:first + k][better], cut[t, first:first + k][better] = f, top[better]
                best = np.maximum(best, value)
            at = first + node
            node = node * 2 + (binned[np.arange(len(y)), feature[t, at]] > cut[t, at])
        leaf[t] = rate * np.bincount(node, g, 2**DEPTH) / (np.bincount(node, h, 2**DEPTH) + 1)
        score += leaf[t][node]
    return {"start": start, "feature": feature, "threshold": edges[np.minimum(cut, BINS - 2), feature], "leaf": leaf}


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of ``x``."""
    total, rows = np.full(len(x), model["start"]), np.arange(len(x))
    for feature, threshold, leaf in zip(model["feature"], model["threshold"], model["leaf"], strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += leaf[node - (2**DEPTH - 1)]
    return 1 / (1 + np.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    The model learns from at most ``max_labelled`` labelled rows, chosen by hash among those that
    are not held out; without any, all scores are 0.5. Null and empty texts are scored too.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]], "y": batch["quality"]})

    chosen = labels.where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").mapInPandas(
        measured, "x array<double>, y int").toPandas()
    model = fit_trees(np.array(rows["x"].tolist()), rows["y"].to_numpy(float)) if len(rows) else None

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield batch[["doc_id", "held_out"]].assign(score=predict(model, x) if model else 0.5)

    return documents.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        scored, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``documents`` that the model does not predict as bad; rows without doc_id stay.

    Rows that share a doc_id go only if all of them are predicted bad.
    """
    bad = score_quality(documents, labels).groupBy("doc_id").agg(F.max("predicted").alias("best")).filter("best = 0")
    return documents.join(bad.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
