"""Manifest of a dataset as a Merkle tree, with a proof for every document.

Each node waits for its children's digests. Nodes are numbered so that parents come after their
children, and a queue ordered by that number hands digests on. Trees are cut into blocks of a
few levels. Within a block the queue is a heap in a task; between blocks Spark's shuffle is the
queue. A second sweep in the opposite order hands each node's siblings down to the leaves below it.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridematch.llm.stored import stored

FAN = 3
LEVELS = 6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree string, at long, size long, digest string"
PATH = "tree string, at long, subroot string, path string"
Step = tuple[str, str]


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def levels_above(size: int, most: int) -> int:
    """Levels over ``size`` nodes until one remains, ``most`` at most."""
    levels = 0
    while levels < most and FAN ** levels < size:
        levels += 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> list[list[str]]:
    """Digests of all levels from ``leaves`` upwards; every node takes its children's digests from the queue."""
    rows: list[list[str]] = [leaves, *([] for _ in range(levels))]
    queue = [(1, i // FAN, i % FAN, d) for i, d in enumerate(leaves)] if levels else []
    while queue:
        level, at = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, at):
            children.append(heappop(queue)[3])
        rows[level].append(digest("".join(children)))
        if level < levels:
            heappush(queue, (level + 1, at // FAN, at % FAN, rows[level][-1]))
    return rows


def sweep_down(rows: list[list[str]], above: list[Step]) -> list[list[Step]]:
    """For each leaf the siblings before and after it and its ancestors, lowest level first."""
    paths = [above] * len(rows[-1])
    for row in reversed(rows[:-1]):
        runs = [row[i - i % FAN:i - i % FAN + FAN] for i in range(len(row))]
        paths = [[("".join(run[:i % FAN]), "".join(run[i % FAN + 1:])), *paths[i // FAN]] for i, run in enumerate(runs)]
    return paths


def folded(leaf: str, path: list[Step]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _written(path: list[Step]) -> str:
    return ",".join(f"{before}:{after}" for before, after in path)


def _read(path: str) -> list[Step]:
    return [tuple(step.split(":")) for step in path.split(",")] if path else []


def _risen(most: int):
    def run(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        size, leaves = int(nodes["size"].iloc[0]), nodes.sort_values("at")["digest"].tolist()
        top = sweep_up(leaves, levels_above(size, most))[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // FAN ** most)], "digest": top})

    return run


def _paths(nodes: pd.DataFrame, above: pd.DataFrame, most: int) -> tuple[pd.DataFrame, str, list[list[Step]]]:
    nodes = nodes.sort_values("at")
    rows = sweep_up(nodes["digest"].tolist(), levels_above(int(nodes["size"].iloc[0]), most))
    return nodes, above["subroot"].iloc[0], sweep_down(rows, _read(above["path"].iloc[0]))


def _handed_down(most: int):
    def run(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, subroot, paths = _paths(nodes, above, most)
        return nodes[["tree", "at"]].assign(subroot=subroot, path=[_written(p) for p in paths])

    return run


def _proven(most: int, root: str):
    def run(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, subroot, paths = _paths(nodes, above, most)
        ends = [folded(new or leaf, path) for leaf, new, path in zip(nodes["digest"], nodes["changed"], paths, strict=True)]
        return pd.DataFrame({"doc_id": nodes["doc_id"].astype("Int64"), "leaf": nodes["digest"], "subroot": subroot, "root": root, "proof_sha256": [
            digest("".join(before + after for before, after in path)) for path in paths], "folded_root": ends, "verified": [end == root for end in ends]})

    return run


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each node's place in its tree from 0, and ``size``, the tree's nodes.

    Nodes are dealt out in ranges, so a large tree takes many tasks, and each range starts where the one before it ends.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    ranges = dealt.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        F.col("tree").alias("of"), F.col("range").alias("in"), F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    rows = dealt.withColumn("place", place).join(ranges, F.expr("tree = of and range = in"))
    return stored(rows.withColumn("at", F.col("first") + F.col("place") - 1).drop("of", "in", "first", "place", "range"))


def _block(levels: int) -> Column:
    return F.expr(f"at div {FAN ** levels}").alias("block")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes, each with the tops of the blocks of the one before; the last has one node for each tree."""
    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        tables.append(stored(tables[-1].groupBy("tree", _block(levels)).applyInPandas(_risen(levels), NODE)))
        largest = -(-largest // FAN ** levels)
    return tables


def descend(tables: list[DataFrame], paths: DataFrame, levels: int, last, schema: str) -> DataFrame:
    """Hand the paths above the trees down from table to table; ``last`` makes the rows for the first one."""
    for k, nodes in reversed(list(enumerate(tables[:-1]))):
        blocks = nodes.groupBy("tree", _block(levels)).cogroup(paths.groupBy("tree", "at"))
        paths = blocks.applyInPandas(_handed_down(levels), PATH) if k else blocks.applyInPandas(last, schema)
    return paths


def leaf_digest(text: Column) -> Column:
    """SHA-256 of all fields, each preceded by its length in bytes."""
    fields = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields)), 256)


def manifest(documents: DataFrame, changed_text: Column, levels: int = LEVELS) -> DataFrame:
    """Leaf, subroot of its source, root, proof digest and check of every document.

    ``changed_text`` is the text that the check finds in place of the original, or null for no
    change. Within a source, documents stand in order of doc_id, null first, and repeated ones in
    order of their digests. Equal rows have proofs of their own. A null source comes first. An
    empty table has no rows and no root; columns other than the five digested ones are ignored.
    """
    # The prefix keeps the order of the names and sets an empty name apart from none.
    leaves = stored(documents.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                     leaf_digest(F.col("text")).alias("digest"), F.when(changed_text.isNotNull(), leaf_digest(changed_text)).alias("changed")))
    by_source = climb(numbered(leaves, ["doc_id", "digest"]), levels)
    subroots = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    whole = climb(numbered(subroots, ["source"]), levels)
    top = whole[-1].first()
    above_all = whole[-1].select("tree", "at", F.lit("").alias("subroot"), F.lit("").alias("path"))
    handed = descend(whole, above_all, levels, _handed_down(levels), PATH).select("at", "path")
    named = whole[0].select("at", F.col("source").alias("tree"), F.col("digest").alias("subroot")).join(handed, "at")
    paths = stored(named.select("tree", F.lit(0).cast("long").alias("at"), "subroot", "path"))
    return descend(by_source, paths, levels, _proven(levels, top.digest if top else ""),
                   "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def without_line_breaks(documents: DataFrame) -> Column:
    """A trial change for ``manifest``: half of the documents, chosen by doc_id, lose their line breaks."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return F.when(chosen & F.contains("text", F.lit("\n")), F.replace("text", F.lit("\n"), F.lit("")))
