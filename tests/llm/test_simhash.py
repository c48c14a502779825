import random
from itertools import combinations, product

import numpy as np
import xxhash

from ridematch.llm import simhash
from ridematch.llm.simhash import allocate, fingerprint, linked_codes, plan, similar_fingerprints, unpacked


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance=3):
    """Least reachable member of each code by comparing all pairs."""
    label = {c: c for c in codes}
    links = [(a, b) for a, b in combinations(codes, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            changed |= label[a] != label[b]
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one\x0b"), (5, "one two"), (6, "One  TWO\n"), (7, "É é ß")]
    for size in (3, 4, 40, 300, 2000):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 5):
                text = list(base)
                for _ in range(edits):
                    text[rng.randrange(size)] = rng.choice(words)
                rows.append((len(rows), " ".join(text)))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, code int")
    codes = {d: plain_fingerprint(t) for d, t in rows}
    label = groups(set(codes.values()))
    least = {}
    for d, c in codes.items():
        least[label[c]] = min(least.get(label[c], d), d)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(documents).collect()}
    assert found == {d: (f"{c:016x}", least[label[c]]) for d, c in codes.items()}
    assert len(set(least.values())) < len(set(codes.values()))


def test_dense_groups_and_skewed_bits_equal_all_pairs(spark):
    rng = random.Random(4)
    codes = set()
    for _ in range(6):  # groups around a centre, some of them close to each other
        centre = rng.getrandbits(64)
        for _ in range(120):
            centre ^= (1 << rng.randrange(64)) if rng.random() < 0.05 else 0
            codes.add(centre ^ sum(1 << b for b in rng.sample(range(40), rng.randrange(6))))
    codes |= {sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(300)}  # nearly all bits are zero
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    label = groups(signed)
    found = {r.node: r.label for r in linked_codes(spark.createDataFrame([(c,) for c in signed], "code long")).collect()}
    assert {c: found.get(c, c) for c in signed} == label


def test_groups_linked_only_between_later_members_equal_all_pairs(spark, monkeypatch):
    # Many fingerprints make the plan choose wide parts with flipped bits; a few stand for them here.
    monkeypatch.setattr(simhash, "plan", lambda *_: [(list(range(32)), 1), (list(range(32, 64)), 1)])
    rng = random.Random(8)
    codes = set()

    def flipped(code, low, high):
        return code ^ sum(1 << b for b in rng.sample(range(32), low) + rng.sample(range(32, 64), high))

    for _ in range(40):  # two pairs, linked by one member of each
        one = rng.getrandbits(64)
        other = flipped(one, 1, 2)
        codes |= {one, other, flipped(one, 0, 3), flipped(other, 0, 3)}
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    found = {r.node: r.label for r in linked_codes(spark.createDataFrame([(c,) for c in signed], "code long")).collect()}
    assert {c: found.get(c, c) for c in signed} == groups(signed)


def test_plan_covers_every_distance():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 5000, np.int64)
    codes[:4000] &= ~np.int64(0xFFFF)  # the low bits hardly tell fingerprints apart
    bits = unpacked(codes).astype(float)
    for rows in (10, 5000, 10**8, 10**11):
        parts = plan(bits.T @ bits * rows / len(codes), rows)
        assert sum(t + 1 for _, t in parts) == 4
        assert len({b for group, _ in parts for b in group}) == sum(len(group) for group, _ in parts)


def test_thresholds_cost_least():
    rng = random.Random(2)
    for parts in (2, 3, 4):
        costs = [[0.0, *sorted(rng.random() * 9 for _ in range(4))] for _ in range(parts)]
        want = min(sum(c[t + 1] for c, t in zip(costs, ts)) for ts in product(range(-1, 4), repeat=parts) if sum(ts) == 4 - parts)
        assert abs(allocate(costs, 4 - parts)[0] - want) < 1e-9


def test_long_text_counts_every_shingle():
    rng = random.Random(6)
    text = " ".join(rng.choices("abcdefgh", k=70_000))
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_no_documents_and_rows_without_id(spark):
    assert similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x y z")], "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in similar_fingerprints(rows).collect())) == [(0, 0), (0, 7), (7, 7), (7, 7)]
