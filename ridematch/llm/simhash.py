"""Near-duplicate documents as groups of 64-bit fingerprints that differ in few bits.

Fingerprints within ``DISTANCE`` bits are found by the general pigeonhole principle. The bits are
dealt into parts with a threshold each. If the thresholds add up to ``DISTANCE - parts + 1``, two
fingerprints that link are within the threshold in at least one part. A threshold of -1 skips a
part, 0 looks up equal values and more looks up all values so many flipped bits away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.llm.stored import stored
from ridematch.llm.url_filter import components

BITS = 64
SEED = 42
SHINGLE = 3
DISTANCE = 3
BLOCK = 1 << 16
ROW_COST = 20  # a row that is shuffled costs about as much as so many comparisons
CROWDED = 6  # a row whose key has several members is read about so many times more


def unpacked(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each 64-bit value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: str | None) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    width = min(SHINGLE, len(words))
    if not width:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    counts = np.zeros(BITS, np.int64)
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)]:
        counts += unpacked(np.array(block, "<u8")).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(words) - width + 1, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "code": np.array([fingerprint(t) for t in batch["text"]], np.int64)})


def _shared_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's fingerprints have both of two bits, for each pair of bits."""
    total = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = unpacked(batch["code"].to_numpy(np.int64)).astype(np.float64)
        total += (bits.T @ bits).astype(np.int64)
    at = np.indices(total.shape).reshape(2, -1)
    yield pd.DataFrame({"x": at[0], "y": at[1], "n": total.ravel()})


def group_bits(shared: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, correlated bits together."""
    rate = np.diag(shared) / rows
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    alike = np.abs(shared / rows - np.outer(rate, rate)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: alike[b, left].max())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that 0, 1, ... up to ``most`` bits at most differ, from each bit's own chance to differ."""
    chance = np.eye(1, most + 1)[0]
    for p in differ:
        chance = chance * (1 - p) + np.r_[0, chance[:-1]] * p
    return np.cumsum(chance)


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost that add up to ``total``; ``costs`` lists each part's cost at -1, 0, 1, ..."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, -1):
                new = (cost + more, [*chosen, threshold])
                step[spent + threshold] = min(step.get(spent + threshold, new), new)
        best = step
    return best[total]


def plan(shared: np.ndarray, rows: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """The parts to look up, each with its threshold, that promise the least work for so many fingerprints."""
    rate = np.diag(shared) / rows
    options = []
    for parts in range(2, distance + 2):
        groups = group_bits(shared, rows, parts)
        costs = []
        for group in groups:
            near = within(2 * rate[group] * (1 - rate[group]), distance)
            probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            reads = 1 + CROWDED * (1 - np.exp(-rows * near[0]))
            costs.append([0.0, *(rows * ROW_COST * (1 + probes) * reads + rows * rows / 2 * near)])
        cost, thresholds = allocate(costs, distance - parts + 1)
        options.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(options)[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keyed(codes: DataFrame, parts: list[tuple[list[int], int]], probing: bool) -> DataFrame:
    """Each fingerprint under its own value in every part or, when probing, under all values within the threshold."""
    keys = []
    for at, (group, threshold) in enumerate(parts):
        value = F.col("code").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
        for flips in range(threshold + 1 if probing else 1):
            for bits in combinations(group, flips):
                keys.append(F.struct(F.lit(at).alias("part"), value.bitwiseXOR(F.lit(_signed(sum(1 << b for b in bits)))).alias("value")))
    return codes.select("*", F.inline(F.array(*keys)))


def _links(probes: DataFrame, members: DataFrame, distance: int, also: str = "true") -> DataFrame:
    """Links between probes (column code) and members (column other) under the same key."""
    near = F.expr(f"bit_count(p.code ^ m.other) between 1 and {distance} and {also}")
    same = (F.col("p.part") == F.col("m.part")) & (F.col("p.value") == F.col("m.value"))
    return probes.alias("p").join(members.alias("m"), same & near).select(F.col("p.code").alias("a"), F.col("m.other").alias("b"))


def linked_codes(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """node and label of every distinct ``code`` that has a link; equal labels mark a group.

    The first links go to the least member of each key. They join dense groups, so that later only
    members of different groups under one key are compared, and never all pairs of a group.
    """
    shared = np.zeros((BITS, BITS))
    for row in codes.mapInPandas(_shared_bits, "x int, y int, n long").groupBy("x", "y").agg(F.sum("n").alias("n")).collect():
        shared[row.x, row.y] = row.n
    parts = plan(shared, max(1, codes.count()), distance)
    heads = stored(_keyed(codes, parts, False).groupBy("part", "value").agg(F.min("code").alias("other"), F.count("*").alias("members")))
    first = stored(_links(_keyed(codes, parts, True), heads, distance).distinct())
    crowded = heads.filter("members > 1").select("part", "value")
    groups = codes.join(_labels(first), F.col("code") == F.col("node"), "left").select("code", F.coalesce("label", "code").alias("label"))
    groups = stored(groups)
    members = _keyed(groups, parts, False).join(crowded, ["part", "value"], "left_semi").withColumnRenamed("code", "other")
    main = members.groupBy("part", "value", "label").count().groupBy("part", "value").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"))
    members, probes = members.join(main, ["part", "value"]), _keyed(groups, parts, True).join(main, ["part", "value"])
    # Of a probe and a member in different groups, at least one is outside the key's largest group. A key
    # whose members are all in one group still counts: a probe from another group may reach it by flipped bits.
    apart = "p.label != m.label"
    rest = _links(probes, members.filter("label != main"), distance, apart).union(
        _links(probes.filter("label != main"), members.filter("label = main"), distance, apart))
    return _labels(first.union(stored(rest.distinct())))


def _labels(links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return components(links)


def similar_fingerprints(documents: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (smallest doc_id reachable by links) of every row.

    Null texts and texts without words have fingerprint zero, which links like any other. Repeated
    rows and doc_ids are kept, each with the group of its own text. Rows without doc_id take part;
    a group of such rows alone has no component_id. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(texts.mapInPandas(_fingerprints, "doc_id long, code long"))
    classes = stored(rows.groupBy("code").agg(F.min("doc_id").alias("least")))
    labels = linked_codes(classes.select("code"), distance)
    named = classes.join(labels, F.col("code") == F.col("node"), "left").select("code", "least", F.coalesce("label", "code").alias("label"))
    named = stored(named)
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    found = rows.join(named.join(least, "label").select("code", "component_id"), "code")
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
