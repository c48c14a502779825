"""Find benchmark items, also reworded ones, inside documents.

Passages are TF-IDF vectors over hashed words. Executors sum the random sketch of their Gram matrix,
from which one small decomposition gives the latent space (randomised SVD in the Nystrom form).
Every window of a text that is close to an item is its candidate; the longest common subsequence of words and the
words of the item's last sentence, its answer, decide. What a run of windows lacks, none of them has, so most go at once.
A text that holds a certain share of an item also holds some of its rarest words, so only windows around these get a vector.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.llm.line_dedup import BUCKETS, bucket_of, word_ranks
from ridematch.llm.word_hashes import word_hashes

FEATURES = 4096
RANK = 64
PASSAGE = 64
STEP = 8
CLOSE = 0.2
COMMON = 0.5
FEWEST = 5  # words that a text has to hold in any case; shorter items have to be whole
VERBATIM = 0.6  # an item found to this share counts without its answer
ITEM_BLOCK = 4096
SHARED = 5  # rare words of an item that have to lie together before its cosines are computed
CHUNK = 1 << 14
RARE_BITS = 1 << 20


def _feature(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(FEATURES)).astype(np.int64)


def latent_space(documents: DataFrame, weight: np.ndarray, seed: int = 11) -> np.ndarray:
    """Whitened latent vector of every hashed word, from all passages of all documents."""
    probe = np.random.default_rng(seed).standard_normal((FEATURES, RANK)).astype(np.float32)

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weighted = np.zeros((FEATURES, RANK)), probe * weight[:, None]

        def add(parts: list) -> None:
            """Add the words of some texts, cut into passages that end with their text."""
            at = np.concatenate(parts)
            size = np.array([len(p) for p in parts])
            inside = np.arange(len(at)) - np.repeat(size.cumsum() - size, size)
            starts = inside % PASSAGE == 0
            passage = np.add.reduceat(weighted[at], np.flatnonzero(starts))
            order = np.argsort(at.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.diff(at[order], prepend=-1))
            total[at[order][first]] += np.add.reduceat(passage[starts.cumsum()[order] - 1], first)

        waiting, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                at = _feature(word_hashes(text))
                for chunk in np.split(at, range(CHUNK, len(at), CHUNK)):
                    if len(chunk):
                        waiting.append(chunk)
                        held += len(chunk)
                    if held >= CHUNK:
                        add(waiting)
                        waiting, held = [], 0
        if waiting:
            add(waiting)
        yield pd.DataFrame(total * weight[:, None], columns=names).assign(feature=np.arange(FEATURES))

    names = [f"c{i}" for i in range(RANK)]
    schema = ", ".join(f"{c} double" for c in names) + ", feature long"
    rows = documents.select("text").mapInPandas(sketched, schema).groupBy("feature").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    sums = np.zeros((FEATURES, RANK))
    sums[rows["feature"].to_numpy(np.int64)] = rows[names]
    core = probe.T.astype(float) @ sums
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = np.where(values > 1e-9 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0)
    left, scale, _ = np.linalg.svd(sums @ (vectors * root), full_matrices=False)
    inverse = np.where(scale > 1e-6 * max(scale.max(), 1e-300), 1 / np.maximum(scale, 1e-300), 0)
    table = left * inverse * weight[:, None]
    return (table / max(np.abs(table).max(), 1e-300)).astype(np.float32)


def common_words(one: list, two: list) -> int:
    """Length of the longest common subsequence, one bit per word of ``one``."""
    at: dict = {}
    for i, word in enumerate(one):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    free = full
    for word in filter(at.__contains__, two):
        hit = free & at[word]
        free = (free + hit | free - hit) & full
    return len(one) - free.bit_count()


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def least_held(size: int) -> int:
    """Words of an item of ``size`` words that a text has to hold, in order, to match."""
    return max(math.ceil(COMMON * size - 1e-9), min(size, FEWEST))


def rarest(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Rarest words of an item, and how many of them any text has that matches the item."""
    held = least_held(len(words))
    shared = min(SHARED, held)
    return np.unique(words[np.argsort(counts[bucket_of(words)], kind="stable")[:len(words) - held + shared]]), shared


class Items:
    """A block of benchmark items, prepared for the search in texts."""

    def __init__(self, items: list, table: np.ndarray, counts: np.ndarray) -> None:
        self.table, self.items, rare, shared, width = table, [], [], [], []
        for item_id, text in items:
            words = word_hashes(text)
            if len(words):
                sentences = [s for s in re.split(r"(?<=[.?!])\s+", text) if s.strip()]
                self.items.append((item_id, words.tolist(), set(words.tolist()), set(word_hashes(sentences[-1]).tolist()), _unit(table[_feature(words)].sum(0, dtype=np.float64))))
                own, least = rarest(words, counts)
                rare.append(own)
                shared.append(least)
                width.append(-(-(len(words) + STEP - 1) // (2 * STEP)) * 2)
        words = np.concatenate([np.empty(0, np.uint64), *rare])
        owner = np.repeat(np.arange(len(rare)), [len(r) for r in rare])
        order = np.argsort(words, kind="stable")
        self.owner, self.shared, self.width = owner[order], np.array(shared, np.int64), np.array(width, np.int64)
        self.rare, self.first, self.owners = np.unique(words[order], return_index=True, return_counts=True)
        self.known = np.zeros(RARE_BITS, bool)
        self.known[(self.rare % np.uint64(RARE_BITS)).astype(np.int64)] = True

    def places(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Ranges of words, per item, in which enough of its rare words lie together."""
        at = np.flatnonzero(self.known[(words % np.uint64(RARE_BITS)).astype(np.int64)])
        if not len(at):
            return {}
        entry = np.minimum(np.searchsorted(self.rare, words[at]), len(self.rare) - 1)
        real = self.rare[entry] == words[at]
        at, entry = at[real], entry[real]
        n = self.owners[entry]
        item = self.owner[np.repeat(self.first[entry], n) + np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)]
        at = np.repeat(at, n)
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        last = np.arange(len(item)) + self.shared[item] - 1
        inside = last < len(item)
        last = np.minimum(last, len(item) - 1)
        together = np.flatnonzero(inside & (item[last] == item) & (at[last] // STEP - at // STEP < 2 * self.width[item]))
        found: dict = {}
        for i in together.tolist():
            found.setdefault(int(item[i]), []).append((int(at[i]), int(at[last[i]])))
        return found

    def matches(self, text: str | None) -> Iterator[tuple[int, float, float]]:
        """item_id, cosine and share of words in order of each item in ``text``, at its best window."""
        words = word_hashes(text)
        n_steps = -(-len(words) // STEP)
        for item, ranges in self.places(words).items():
            item_id, own, known, answer, vector = self.items[item]
            width, held = int(self.width[item]), least_held(len(own))
            distinct = held - (len(own) - len(known))
            half, final = width // 2, max(0, n_steps - width)
            # Windows that see the rare words, as they are read with half a width on both sides.
            starts = np.unique(np.concatenate([np.arange(max(0, min(high // STEP - width - half + 1, final)), min(low // STEP + half, final) + 1) for low, high in ranges]))
            spans = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
            best = (0.0, 0.0)
            for span in spans:
                begin = int(span[0])
                if len(known.intersection(words[max(0, begin - half) * STEP:(int(span[-1]) + width + half) * STEP].tolist())) < distinct:
                    continue
                part = words[begin * STEP:(int(span[-1]) + width) * STEP]
                steps = np.add.reduceat(self.table[_feature(part)], np.arange(0, len(part), STEP), dtype=np.float64)
                total = np.concatenate((np.zeros((1, RANK)), steps.cumsum(0)))
                near = _unit(total[np.minimum(span - begin + width, len(steps))] - total[span - begin]) @ vector
                close = np.flatnonzero(near >= CLOSE)
                runs = np.split(close, np.flatnonzero(np.diff(span[close]) > width) + 1) if len(close) else []
                while runs:
                    run = runs.pop()
                    seen = words[max(0, span[run[0]] - half) * STEP:(span[run[-1]] + width + half) * STEP].tolist()
                    if len(known.intersection(seen)) < distinct:
                        continue
                    common = common_words(own, seen)
                    share = common / len(own)
                    if common < held or share < best[0] or (share < VERBATIM and 2 * len(answer.intersection(seen)) < len(answer)):
                        continue
                    if len(run) > 1:
                        runs += np.array_split(run, 2)
                    else:
                        best = max(best, (share, float(near[run[0]])))
            if best[0]:
                yield item_id, best[1], best[0]


def _search(documents: DataFrame, items: Items) -> DataFrame:
    """Matches of one block of benchmark items in all documents."""
    known = documents.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True) for match in known.value.matches(text)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "common"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null").mapInPandas(
        searched, "doc_id long, item_id long, cosine double, common double")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, latent cosine and share of the item's words found in order, per leaked item.

    The benchmark is the query set: blocks of its items are sent to all tasks, and each block is
    searched in all documents. Null and empty texts on either side match nothing, nor do rows
    without an id; repeated rows give repeated results.
    """
    counts = word_ranks(documents)
    by_feature = counts.reshape(BUCKETS // FEATURES, FEATURES).sum(0)
    weight = np.log1p(by_feature.sum() / np.maximum(by_feature, 1)).astype(np.float32)
    table = latent_space(documents, weight)
    found, block = None, []
    for row in [*benchmark.filter("item_id is not null and text is not null").select("item_id", "text").toLocalIterator(), None]:
        if row:
            block.append(tuple(row))
        if len(block) == ITEM_BLOCK or (row is None and (block or found is None)):
            part = _search(documents, Items(block, table, counts))
            found, block = part if found is None else found.union(part), []
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
