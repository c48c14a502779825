import hashlib
from math import floor, inf, nan

import numpy as np
import pytest

from ridematch.llm.vector_codes import compress_vectors, search_again, search_all, squares, root_up

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def brute_force(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry in each round, in plain whole numbers."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and abs(x) < inf for x in v))
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = {}
    for i, v, _ in kept:
        whole = [floor(256 * x) for x in v] + [0] * (parts * width - len(v))
        cut[i] = [whole[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else e for k, e in enumerate(books[p])]
    found = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + error[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), error[i], by_label[label], digest) for i, _, label in kept}


@pytest.mark.parametrize(("parts", "entries", "rounds", "count"), [(16, 64, 2, 400), (4, 16, 5, 300), (4, 64, 1, 7), (2, 1, 2, 5)])
def test_codes_equal_a_full_search(spark, parts, entries, rounds, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (12, 3 * parts))
    rows = [(int(i), [float(np.float32(x)) for x in centres[i % 12] + rng.normal(0, 0.02 + 0.1 * (i % 3), 3 * parts)], int(i) % 5 or None) for i in rng.permutation(count) * 3]
    rows += [(10_000, rows[0][1], 1), (10_001, [0.0] * (3 * parts), 1)]
    odd = [(-1, None, 1), (-2, [nan] * (3 * parts), 1), (-3, [inf] + [0.0] * (3 * parts - 1), None), (-4, [None] * (3 * parts), 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in compress_vectors(table, parts, entries, rounds).collect()}
    assert found == brute_force(rows, parts, entries, rounds)


def test_bounds_never_miss_a_nearer_entry():
    rng = np.random.default_rng(8)
    points, entries = rng.integers(-60, 60, (3000, 4)), rng.integers(-60, 60, (40, 4))
    near, low, outer = search_all(points, entries, 6)
    for size in (1, 3, 10, 40, 2):
        new = entries + rng.integers(-size, size + 1, entries.shape)
        near, low, outer, needed = search_again(points, new, root_up(squares(new, entries)), near, low, outer)
        entries = new
        assert (near[:, 0] == np.argmin(squares(points[:, None], entries), 1)).all()
        assert size > 1 or (needed == 0).any() and (needed < 6).mean() > 0.5


def test_no_vectors_other_lengths_and_large_components(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5], None, 0), (2, [], None, 0), (3, [0.5] * 17, 4, 0), (4, [3e38] * 17, 4, 0), (4, [3e38] * 17, 4, 0)]
    found = sorted((r.vec_id, r.error) for r in compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 0)]
