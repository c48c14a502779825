import random
from hashlib import sha256
from zlib import crc32

import pytest

from ridematch.llm.merkle import manifest, without_line_breaks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves):
    """Root, and for every leaf its siblings before and after it on each level, one level at a time."""
    at, paths = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for path, i in zip(paths, at, strict=True):
            run = leaves[i - i % 3:i - i % 3 + 3]
            path.append((run[:i % 3], run[i % 3 + 1:]))
        leaves = [h("".join(leaves[i:i + 3])) for i in range(0, len(leaves), 3)]
        at = [i // 3 for i in at]
    return leaves[0], paths


def plain_manifest(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf_of(*r))) for s in sources}
    trees = {s: plain_tree([leaf_of(*r) for r in m]) for s, m in members.items()}
    root, above = plain_tree([trees[s][0] for s in sources])
    out = []
    for s, shared in zip(sources, above, strict=True):
        for row, own in zip(members[s], trees[s][1], strict=True):
            doc_id, text, *others = row
            path = own + shared
            cut = text.replace("\n", "") if text and crc32(str(doc_id).encode()) % 2 == 0 else text
            end = leaf_of(doc_id, cut, *others)
            for before, after in path:
                end = h("".join([*before, end, *after]))
            proof = h("".join(d for before, after in path for d in before + after))
            out.append((doc_id, leaf_of(*row), trees[s][0], root, proof, end, end == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 4, "": 1, "web": 100, "é": 3, "books": 9, "a": 28, "Z": 2}
    ids = iter(rng.sample(range(10_000), 200))
    rows = [(next(ids), rng.choice([None, "", "x\ny", "a b", "\n", "ü\n"]), rng.choice([None, "en"]), s, rng.choice([None, 5])) for s, n in sizes.items() for _ in range(n)]
    rows += [rows[0], (rows[7][0], "other", None, rows[7][3], 1)]  # a repeated row and a repeated id
    documents = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = manifest(documents, without_line_breaks(documents), levels)
    assert sorted(tuple(r) for r in found.collect()) == plain_manifest(rows)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(None, None, None, None, None, 0)], SCHEMA)
    row = manifest(one, without_line_breaks(one)).first()
    assert (row.doc_id, row.leaf, row.root, row.proof_sha256, row.verified) == (None, h("-----"), h("-----"), h(""), True)
    empty = one.limit(0)
    assert manifest(empty, without_line_breaks(empty)).count() == 0
