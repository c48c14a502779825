"""Compress vectors to short codes: each part of a vector becomes the number of a codebook's nearest entry.

Codebooks are fitted by rounds of assigning all parts and moving each entry to the mean of its
parts. Between rounds every part keeps its closest entries in order, each with a lower bound of its
distance, and one outer bound for all other entries. After the entries have moved, the bounds tell
which entries can be nearest now; only those are compared, in whole numbers. The number of entries
kept follows how many were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.llm.stored import stored

SCALE = 256
LARGEST = 1 << 23  # components beyond are cut to it, so that squared distances stay exact
FAR = np.int64(1 << 30)
CHUNK = 2000
STATE = "vec_id long, label string, points binary, near binary, low binary, outer binary, needed int"


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return ((points - entries) ** 2).sum(-1)


def root_down(squared: np.ndarray) -> np.ndarray:
    """Whole lower bound of a distance."""
    root = np.sqrt(squared).astype(np.int64)
    return root - (root * root > squared)


def root_up(squared: np.ndarray) -> np.ndarray:
    """Whole upper bound of a distance."""
    return root_down(squared) + 1


def search_all(points: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries of each point in order, their lower bounds, and the outer bound."""
    distance = squares(points[:, None], entries)
    order = np.argsort(distance, 1, kind="stable")[:, :keep + 1]
    low = root_down(np.take_along_axis(distance, order, 1))
    outer = low[:, keep] if len(entries) > keep else np.full(len(points), FAR)
    return order[:, :keep], low[:, :keep], outer


def search_again(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
                 outer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries after all entries moved by up to ``moved``, and how many had to be compared."""
    keep = near.shape[1]
    near, outer = near.copy(), outer - moved.max()
    low = np.minimum.accumulate(np.c_[low - moved[near], outer][:, ::-1], 1)[:, ::-1][:, :keep].copy()
    own = squares(points, entries[near[:, 0]])
    bounds = np.c_[low[:, 1:], outer]
    needed = ((bounds <= 0) | (bounds * bounds <= own[:, None])).sum(1)
    listed = np.flatnonzero((needed > 0) & (needed < keep))
    distance = squares(points[listed, None], entries[near[listed]])
    order = np.argsort(distance * len(entries) + near[listed], 1)
    near[listed] = np.take_along_axis(near[listed], order, 1)
    low[listed] = root_down(np.take_along_axis(distance, order, 1))
    rest = np.flatnonzero(needed == keep)
    near[rest], low[rest], outer[rest] = search_all(points[rest], entries, keep)
    return near, low, outer, needed


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors in units of 1/256, rounded down; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return np.clip(np.floor(out * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch.iloc[at:at + CHUNK] for batch in batches for at in range(0, len(batch), CHUNK))


def _array(column: pd.Series, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), *shape).astype(np.int64)


def _state(batch: pd.DataFrame, points: np.ndarray, found: list, keep: int) -> pd.DataFrame:
    """Rows to store, with no more than ``keep`` entries for each part."""
    near, low, outer, needed = (np.stack(x, 1) for x in zip(*found, strict=True))
    if keep < near.shape[2]:
        outer = np.minimum(outer, low[:, :, keep])
    columns = {"points": points.astype(np.int32), "near": near[:, :, :keep].astype(np.uint8), "low": low[:, :, :keep].astype(np.int32), "outer": outer.astype(np.int32)}
    return batch[["vec_id", "label"]].assign(**{k: [row.tobytes() for row in v] for k, v in columns.items()}, needed=needed.max(1))


def _first(books: np.ndarray, keep: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            points = whole_numbers(batch["embedding"], books.shape[0] * books.shape[2]).reshape(len(batch), books.shape[0], -1)
            found = [(*search_all(points[:, i], book, keep), np.zeros(len(batch), np.int64)) for i, book in enumerate(books)]
            yield _state(batch, points, found, keep)

    return run


def _next(books: np.ndarray, moved: np.ndarray, had: int, keep: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            points = _array(batch["points"], np.int32, len(books), books.shape[2])
            near, low, outer = (_array(batch[c], kind, len(books), *shape) for c, kind, shape in (
                ("near", np.uint8, (had,)), ("low", np.int32, (had,)), ("outer", np.int32, ())))
            found = [search_again(points[:, i], book, moved[i], near[:, i], low[:, i], outer[:, i]) for i, book in enumerate(books)]
            yield _state(batch, points, found, keep)

    return run


def _sums(parts: int, entries: int, keep: int) -> Callable:
    """Count and component sums of the parts that a task assigns to each entry."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in _chunks(batches):
            points = _array(batch["points"], np.int32, parts, -1)
            near = _array(batch["near"], np.uint8, parts, keep)[:, :, 0]
            total = np.zeros((parts, entries, points.shape[2] + 1), np.int64) if total is None else total
            np.add.at(total, (np.arange(parts), near), np.concatenate([np.ones((len(batch), parts, 1), np.int64), points], 2))
        if total is not None:
            at = np.indices(total.shape).reshape(3, -1)
            yield pd.DataFrame({"part": at[0], "entry": at[1], "position": at[2], "n": total.ravel()})

    return run


def _coded(books: np.ndarray, keep: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            points = _array(batch["points"], np.int32, len(books), books.shape[2])
            near = _array(batch["near"], np.uint8, len(books), keep)[:, :, 0]
            error = squares(points, books[np.arange(len(books)), near]).sum(1)
            yield batch[["vec_id", "label"]].assign(code=[row.astype(np.uint8).tobytes().hex() for row in near], error=error)

    return run


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every vector without null or non-finite components.

    A codebook starts as its part of the vectors with the smallest vec_id; with fewer vectors than
    ``entries`` (256 at most) it is shorter. Ties go to the lower entry. Repeated rows are coded
    each. Vectors of other lengths count as if they ended in zeros, up to the longest one and a
    multiple of ``parts``. Components beyond 32,768 count as that. Rows without label form a group
    of their own; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding").filter(finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    start = kept.orderBy("vec_id", "embedding").limit(entries).toPandas()
    books = whole_numbers(start["embedding"], parts * width).reshape(len(start), parts, width).swapaxes(0, 1)
    keep = max(1, min(len(start), entries // 8))
    state = stored(kept.mapInPandas(_first(books, keep), STATE))
    for at in range(rounds):
        total = np.zeros((parts, len(start), width + 1), np.int64)
        sums = state.mapInPandas(_sums(parts, len(start), keep), "part int, entry int, position int, n long")
        for row in sums.groupBy("part", "entry", "position").agg(F.sum("n").alias("n")).collect():
            total[row.part, row.entry, row.position] = row.n
        count = total[:, :, :1]
        new = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)
        moved = np.where((new != books).any(2), root_up(squares(new, books)), 0)
        had, books = keep, new
        if at:  # as many entries as nearly all parts needed before
            keep = max(min(2, keep), min(keep, 1 + (state.agg(F.percentile_approx("needed", 0.99)).first()[0] or 0)))
        state = stored(state.mapInPandas(_next(books, moved, had, keep), STATE))
    coded = stored(state.mapInPandas(_coded(books, keep), "vec_id long, label string, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
