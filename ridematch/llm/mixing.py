"""Mix sources to target weights by fitting each source's word budget exactly where it can be.

Documents are counted by exact length. A proportional share of every length is taken first, then
documents worth some hundred thousand words are handed back, the shortest first, and a bounded-knapsack
search fills what is left. Seeded hashes then choose that many documents per length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096
SEARCHED = 1 << 18  # words that the search may place anew; a smaller source is fitted by search alone


def source_targets(sizes: dict, weights: tuple = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> dict:
    """Target words per source: ``share`` of all words by weight, at most ``repeats`` times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, rest = {}, set(order), share * sum(sizes.values())
    while left:
        unit = rest / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * unit >= repeats * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in left}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        left -= full
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    No choice comes closer where ``budget`` is at most ``SEARCHED`` words.
    """
    total = int((lengths * counts).sum())
    take = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths)
    if total <= budget:
        return counts.copy()
    seen = used = 0
    for i in order[lengths[order] > 0]:
        seen += int(lengths[i] * counts[i])
        take[i] = min(counts[i], max(0, (seen * budget // total - used) // lengths[i]))
        used += int(take[i] * lengths[i])
    # A few documents of many lengths give the search more to combine than many of one length.
    most = 1
    while True:
        back = np.minimum(take, most)
        back[order] *= (back * lengths)[order][::-1].cumsum()[::-1] <= SEARCHED
        if most >= take.max() or 2 * int((back * lengths).sum()) >= SEARCHED:
            break
        most *= 2
    take -= back
    rest = budget - int((take * lengths).sum())
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    last = np.full(rest + 1, -1)
    pieces = []
    for i in order[::-1]:
        spare, part = int(counts[i] - take[i]), 1
        while spare > 0 and 0 < lengths[i] * part <= rest and not reached[rest]:
            part = min(part, spare)
            weight = int(lengths[i] * part)
            if weight > rest:
                break
            new = np.zeros_like(reached)
            new[weight:] = reached[:-weight]
            new &= ~reached
            last[new] = len(pieces)
            reached |= new
            pieces.append((i, part, weight))
            spare -= part
            part *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, part, weight = pieces[last[at]]
        take[i] += part
        at -= weight
    return take


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """doc_id, source, size, source_size, target and taken words of every row of ``documents``.

    Null texts have size 0 and null sources form one source. Repeated rows are separate documents;
    reruns choose the same ones. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    docs = reliable_checkpoint(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("pick")))
    counts = docs.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = {r.source: r.words for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in source_targets(sizes).items()],
                                    "of string, source_size long, target double")

    def quotas(rows: pd.DataFrame) -> pd.DataFrame:
        target, size = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
        whole = int(target // size) if size else 0
        extra = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - whole * size)) if whole < 2 else 0
        return rows.assign(whole=whole, extra=extra)

    known = counts.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    fitted = known.groupBy("source").applyInPandas(
        quotas, "source string, size long, n long, source_size long, target double, whole long, extra long")
    fitted = fitted.withColumnsRenamed({"source": "of", "size": "length"})
    rows = docs.join(fitted, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).withColumn(
        "part", F.expr(f"pmod(pick, ceil(n / {GROUP_ROWS}))"))
    # Ranks stay within parts of bounded size; earlier parts' counts say how much of the quota is left.
    parts = rows.groupBy("source", "size", "part").agg(F.count("*").alias("in_part"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0))).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), "before")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("pick", "doc_id"))
    placed = rows.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
    chosen = (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return placed.withColumn("rank", rank).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("whole") + chosen)).alias("taken"))
