"""Exact near-duplicate groups over 5-word shingles, found by prefix filtering.

A document is its set of distinct shingles, rarest first. Two sets with Jaccard similarity 0.8 or
more share a shingle among their first ``n - ceil(0.8 n) + 1``, so only documents that share such a
shingle are compared, and most of those shingles occur in one document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.llm.url_filter import components
from ridematch.llm.stored import stored
from ridematch.llm.word_hashes import mix, shingles

PERCENT = 80
BUCKETS = 1 << 17
SKETCH_BITS = 2048  # of a small set; larger sets have more
PARITY = [f"p{i}" for i in range(16)]
MEMBERS = 1000  # about so many texts are compared with one first text in a task


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(BUCKETS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """Documents by hash bucket of their shingles: a table of fixed size that tells common shingles from rare ones."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _bucket(shingles(text)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def prefix(grams: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The rarest shingles of a set; two sets of the given similarity always share one of theirs."""
    if not len(grams):
        return grams
    return grams[np.lexsort((grams, counts[_bucket(grams)]))[:len(grams) * (100 - percent) // 100 + 1]]


def sketch(grams: np.ndarray) -> bytes:
    """Parity of the set's size in each of many buckets; two sets differ in at least as many shingles as bits.

    The number of buckets is a power of two and at least twice the set's size, so large sets can be told apart too.
    """
    size = max(SKETCH_BITS, 1 << (2 * len(grams)).bit_length())
    return np.packbits(np.bincount((grams % np.uint64(size)).astype(np.int64), minlength=size) & 1).tobytes()


def folded(bits: bytes, width: int) -> np.ndarray:
    """A sketch folded to ``width`` bytes, which are still parities."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint8).reshape(-1, width))


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, two hashes and the parity sketch of every text's set."""
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        bits = [sketch(s) for s in sets]
        parity = np.array([folded(b, 8 * len(PARITY)) for b in bits], np.uint8).reshape(-1, 8 * len(PARITY)).view(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                            "set_a": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                            "set_b": [int(np.bitwise_xor.reduce(mix(s + np.uint64(7)), initial=np.uint64(0)).astype(np.int64)) for s in sets],
                            "bits": bits, **dict(zip(PARITY, parity.T, strict=True))})


def _signs(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each text's doc_id as ``rep`` with every shingle of its prefix."""
    known = texts.sparkSession.sparkContext.broadcast(counts)

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "signs": [prefix(shingles(t), known.value).view(np.int64) for t in batch["text"]]})

    return texts.mapInPandas(signed, "rep long, signs array<long>").select(F.explode("signs").alias("sign"), "rep")


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        widths = np.minimum(batch["bits_a"].map(len), batch["bits_b"].map(len))
        for width, part in batch.groupby(widths):
            x, y = (np.stack([folded(bits, width) for bits in part[c]]) for c in ("bits_a", "bits_b"))
            differ = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            yield part.loc[(100 + PERCENT) * differ <= (100 - PERCENT) * (part["n_a"] + part["n_b"]).to_numpy(), ["a", "b"]]


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sets are similar, from rows sorted by a, part and b; the text of ``a`` itself comes first."""
    group, firsts = None, []
    for batch in batches:
        keep = []
        for a, part, b, text in zip(batch["a"], batch["part"], batch["b"], batch["text"], strict=True):
            if group != (a, part):
                group, firsts = (a, part), []
            grams = shingles(text)
            if a == b:
                firsts.append(grams)
            shared = [(len(np.intersect1d(x, grams, assume_unique=True)), len(x) + len(grams)) for x in firsts if a != b]
            keep.append(any(100 * both >= PERCENT * (total - both) for both, total in shared))
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def _links(pairs: DataFrame, rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a < b) whose sets are similar: parity sketches rule most others out before whole texts are joined."""
    def sided(side: str) -> DataFrame:
        return rows.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))

    pairs = stored(pairs.distinct())
    near = stored(pairs.join(sided("a"), "a").join(sided("b"), "b").mapInPandas(_near, "a long, b long").distinct())
    # Texts meet by their first one, in several parts where it has many.
    parts = near.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    # Stored, as Spark then knows how few they are and need not shuffle all texts to find theirs.
    members = stored(near.join(parts, "a").select("a", F.expr("pmod(hash(b), parts)").alias("part"), "b").union(
        parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "a")))
    whole = members.join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "part", "b", "text")
    return stored(whole.repartition("a", "part").sortWithinPartitions("a", "part", "b").mapInPandas(_similar, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row.

    Documents link when 100 * intersection >= 80 * union of their shingle sets. Null and empty
    texts have no shingles and stay alone. Equal sets are compared once, by their smallest doc_id.
    Rows without doc_id link nothing and take the group of an equal set; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(texts.mapInPandas(
        _measured, f"doc_id long, n_shingles long, set_a long, set_b long, bits binary, {' long, '.join(PARITY)} long"))
    key = ["n_shingles", "set_a", "set_b"]
    classes = stored(rows.filter("n_shingles > 0 and doc_id is not null").groupBy(key).agg(F.min("doc_id").alias("rep")))
    # Mostly there are fewer copies than other texts, so leaving them out moves less than looking up the others.
    copies = stored(rows.select("doc_id").distinct().join(classes, F.col("doc_id") == F.col("rep"), "left_anti"))
    signs = _signs(texts.filter("doc_id is not null").join(copies, "doc_id", "left_anti"), shingle_counts(texts))
    # Texts that share a shingle also share the first text that has it. Two texts often share many
    # shingles but few first texts, so they meet there.
    shared = signs.withColumn("low", F.min("rep").over(Window.partitionBy("sign"))).filter("low < rep").select("low", "rep").distinct()
    measures = rows.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), *PARITY)
    members = stored(stored(shared).join(measures, "rep"))
    differ = " + ".join(f"bit_count(x.{p} ^ y.{p})" for p in PARITY)
    sizes = f"100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)"
    fits = f"{sizes} and {100 + PERCENT} * ({differ}) <= {100 - PERCENT} * (x.n + y.n)"
    pair = [F.col("x.rep").alias("a"), F.col("y.rep").alias("b")]
    links = _links(measures.alias("x").join(members.alias("y"), F.expr(f"x.rep = y.low and {fits}")).select(*pair), rows, texts)
    # The first links join most copies; only texts still apart are compared pairwise.
    joined = _labels(links)
    labelled = members.join(joined, F.col("rep") == F.col("node"), "left").withColumn("label", F.coalesce("label", "rep")).drop("node")
    split = labelled.groupBy("low").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most").select("low")
    apart = stored(labelled.join(split, "low", "left_semi"))
    rest = apart.alias("x").join(apart.alias("y"), F.expr(f"x.low = y.low and x.rep < y.rep and x.label != y.label and {fits}")).select(*pair)
    labels = _labels(links.union(_links(rest, rows, texts)))
    named = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        *(F.col(c).alias(f"of_{c}") for c in key), F.coalesce("label", "rep").alias("component"))
    same = F.expr(" and ".join(f"{c} = of_{c}" for c in key))
    return rows.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _labels(links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return components(links)


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """Rows of ``documents`` without later members of a near-duplicate group; the smallest doc_id stays."""
    later = near_duplicate_groups(documents).filter("doc_id != component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
