"""Quality rules as a ledger: each rule runs once per text and leaves one failure bit.

Policies are named sets of rules applied to the stored bits, so a changed policy or an ablation
never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
POLICIES = {"base": ["few_words", "repeated_words"], "v1": list(RULES)}


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated 3-word windows, lines."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        ids: dict[bytes, int] = {}
        code = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
        _, pair = np.unique(code[:-1] * len(ids) + code[1:], return_inverse=True)
        _, group, times = np.unique(pair[:-1] * len(ids) + code[2:], return_inverse=True, return_counts=True)
        hit = times[group] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(hit)] |= hit
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated, len(lines))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, whose bit i is set if rule i of RULES fails.

    Null and empty texts have zero words and so fail ``few_words``; repeated rows stay.
    """
    columns = [c.split()[0] for c in f"{MEASURES}, n_lines long".split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([measure(t) for t in batch["text"]], columns=columns, dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    measured = documents.select("doc_id", "text").mapInPandas(run, f"doc_id long, {MEASURES}, n_lines long")
    bits = " | ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it removes."""
    mask = policy_mask(policy)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy])))
    rows = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count().select("bits", "count", rules.alias("r"))
    return rows.groupBy("r.rule").agg(
        F.sum(F.expr("if((bits & r.bit) != 0, count, 0)")).alias("fails"),
        F.sum(F.expr("if(bits = r.bit, count, 0)")).alias("fails_alone"))


def apply_rules(documents: DataFrame) -> DataFrame:
    """Measurements of each document and whether the base and the current policy keep it."""
    failed = F.col("failed")
    return rule_ledger(documents).select(
        "doc_id", *(c.split()[0] for c in MEASURES.split(", ")),
        (failed.bitwiseAND(policy_mask("base")) != 0).alias("base_failed"),
        (failed.bitwiseAND(policy_mask("v1")) == 0).alias("kept"), "failed")
