"""Remove lines that repeat an earlier line of the corpus, by an exact set-similarity join.

A line is its set of distinct words, rarest first. Two sets of similarity 0.8 or more share a word
among their first ``n - ceil(0.8 n) + 1``, so only lines that share such a word, and whose sizes
still allow the similarity, are compared. Equal sets are one row before that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.llm.stored import stored
from ridematch.llm.word_hashes import mix, words_by_line

PERCENT = 80
BUCKETS = 1 << 16
PARTS = 8  # words are compared in so many parts, one after the other


def bucket_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(BUCKETS)).astype(np.int64)


def word_ranks(documents: DataFrame) -> np.ndarray:
    """Occurrences of words by hash bucket over all documents: a table of fixed size, whatever the corpus."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(bucket_of(words_by_line(text)[0]), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = documents.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def word_lines(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """doc_id, line number and distinct words, rarest first, of every line with a word.

    ``id`` is a hash of the set, taken from whole word hashes, as ``words`` holds only half of each.
    ``low`` and ``high`` hold 128 parity bits of the set: two sets differ in at least as many words as bits.
    """
    # Words sort by (count of their bucket, hash); the rank of a bucket holds that order in one number.
    order = np.empty(BUCKETS, np.int64)
    order[np.argsort(ranks, kind="stable")] = np.arange(BUCKETS)
    known = documents.sparkSession.sparkContext.broadcast(order)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.empty(0, np.int64)
            ids, numbers, sizes, sets, keys, parity = [none], [none], [none], [none.astype(np.int32)], [np.empty(0, np.uint64)], [np.empty((0, 2), np.uint64)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words, line = words_by_line(text.as_py())
                place = np.lexsort((words, known.value[bucket_of(words)], line))
                words, line = words[place], line[place]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
                words, line = words[new], line[new]
                start = np.flatnonzero(np.diff(line, prepend=-1))
                if len(start):
                    bit = np.uint64(1) << (words & np.uint64(63))
                    upper = (words & np.uint64(64)) > 0
                    parity.append(np.bitwise_xor.reduceat(np.stack([bit * ~upper, bit * upper], 1), start))
                    keys.append(np.add.reduceat(mix(words), start))
                    ids.append(np.full(len(start), doc_id))
                    numbers.append(line[start])
                    sizes.append(np.diff(np.append(start, len(line))))
                    sets.append(words.astype(np.uint32).view(np.int32))
            ends = np.concatenate(([0], np.concatenate(sizes).cumsum())).astype(np.int32)
            low, high = np.concatenate(parity).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids)), pa.array(np.concatenate(numbers).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets))), pa.array(low.copy()), pa.array(high.copy()),
                 pa.array(np.concatenate(keys).view(np.int64))],
                names=["doc_id", "line", "words", "low", "high", "id"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null").mapInArrow(
        split, "doc_id long, line int, words array<int>, low long, high long, id long")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Ids of ``later`` lines that are similar to their ``earlier`` one."""
    asked = pairs.distinct()
    ends = asked.select("earlier", "later", F.explode(F.array("earlier", "later")).alias("id"))
    # Sets are looked up once for both ends of a pair.
    both = ends.join(sets.select("id", "words"), "id").groupBy("earlier", "later").agg(F.min("words").alias("x"), F.max("words").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.filter(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("later").distinct())


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and line number (from 0) of each line similar to an earlier one, by doc_id and line number.

    Lines without words are left alone, as are rows without doc_id or text.
    Rows that share a doc_id count as one document: equal line numbers in them do not repeat each other.
    """
    lines = word_lines(documents, word_ranks(documents))
    sets = stored(lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("born"), *(F.first(c).alias(c) for c in ("words", "low", "high"))))
    size = F.size("words")
    # A smaller set reaches the similarity with no other set: one word more or less is too much.
    heads = stored(sets.filter((100 - PERCENT) * size >= PERCENT).select(
        "id", "born", size.alias("n"), "low", "high", F.slice("words", 1, size - F.ceil(size * PERCENT / 100).cast("int") + 1).alias("head")))

    def fits(x: str, y: str):
        """Whether sizes and parity bits allow the similarity."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        differ = F.expr(f"bit_count({x}.low ^ {y}.low) + bit_count({x}.high ^ {y}.high)")
        return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * differ <= (100 - PERCENT) * (n + m))

    def members(some: DataFrame, part: int) -> DataFrame:
        """One row for each word of a head, of one part of all words."""
        return some.select("id", "born", "n", "low", "high", F.explode(F.filter("head", lambda w: F.pmod(w, F.lit(PARTS)) == part)).alias("word"))

    def in_parts(pairs_of: Callable[[int], DataFrame]) -> DataFrame:
        """Pairs of all words, found part by part, so that only one part's rows lie on disk at a time."""
        return reduce(DataFrame.union, [stored(pairs_of(part).distinct()) for part in range(PARTS)])

    # Most copies match the first line with their word or the one just before them.
    group = Window.partitionBy("word").orderBy("born", "id")
    me = F.struct("id", "n", "low", "high")

    def tried(part: int) -> DataFrame:
        placed = members(heads, part).select(me.alias("l"), F.first(me).over(group).alias("first"), F.lag(me).over(group).alias("before")).filter("before is not null")
        found = F.array(*(F.when(fits("l", side), F.col(f"{side}.id")) for side in ("first", "before")))
        return placed.select(F.explode(found).alias("earlier"), F.col("l.id").alias("later")).filter("earlier is not null")

    gone = _similar(in_parts(tried), sets)
    # Only the others meet the rest of their group.
    left = stored(heads.join(gone.withColumnRenamed("later", "id"), "id", "left_anti"))

    def others(part: int) -> DataFrame:
        pairs = members(left, part).alias("l").join(members(heads, part).alias("e"), F.expr("l.word = e.word and e.born < l.born")).filter(fits("l", "e"))
        return pairs.select(F.col("e.id").alias("earlier"), F.col("l.id").alias("later"))

    gone = gone.union(_similar(in_parts(others), sets)).select(F.col("later").alias("id"), F.lit(True).alias("gone"))
    known = sets.select("id", "born").join(gone, "id", "left")
    return lines.select("doc_id", "line", "id").join(known, "id").filter(
        F.coalesce("gone", F.lit(False)) | (F.struct("doc_id", "line") > F.col("born"))).select("doc_id", "line").distinct()


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut out of ``text``, and their numbers in ``removed_lines``.

    Texts without repeated lines, null ones included, stay as they are, with null ``removed_lines``.
    """
    gone = repeated_lines(documents).groupBy(F.col("doc_id").alias("of_doc")).agg(F.sort_array(F.collect_list("line")).alias("removed"))
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (l, i) -> not array_contains(removed, i)), '\\n')")
    columns = [c for c in documents.columns if c not in ("text", "removed_lines")]
    rows = documents.select(*columns, "text").join(gone, F.col("doc_id") == F.col("of_doc"), "left")
    return rows.select(*columns, F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), F.col("removed").alias("removed_lines"))
