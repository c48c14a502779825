import random

import numpy as np
import pandas as pd

from ridematch.llm.ngram_join import _near, keep_one_per_group, near_duplicate_groups, sketch


def brute_force(rows):
    """Smallest reachable doc_id by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    label = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d]) for d in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  TWO"), (5, "one")]
    for size in (5, 8, 9, 12, 20, 40, 80, 300, 900):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for edits in (0, 0, 1, 1, 2, size // 50, size // 40, size // 30, size // 25):
                words = list(base)
                for _ in range(edits):
                    words[rng.choice((0, len(words) - 1, rng.randrange(len(words))))] = rng.choice(vocabulary)
                rows.append((len(rows), " ".join(words + rng.choices(vocabulary, k=rng.randrange(3)))))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    expected = brute_force(rows)
    assert found == expected
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, low) in expected.items() if d == low}


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_tell_large_sets_apart():
    rng = np.random.default_rng(3)
    shared, *own = (rng.integers(0, 2**63, size=n).astype(np.uint64) for n in (14_000, 6_000, 6_000, 500))
    one, loose, close = (np.unique(np.concatenate([shared, part])) for part in (own[0], own[1], np.concatenate([own[0], own[2]])))
    pairs = pd.DataFrame([(1, 2, len(one), len(loose), sketch(one), sketch(loose)), (1, 3, len(one), len(close), sketch(one), sketch(close))],
                         columns=["a", "b", "n_a", "n_b", "bits_a", "bits_b"])
    assert [b for near in _near([pairs]) for b in near["b"]] == [3]
