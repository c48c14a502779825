"""Benchmark items and documents of invented words."""

import random

from ridematch.llm.decontamination import common_words, find_leaks, remove_leaks


def test_finds_planted_and_reworded_items(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]

    def text(size):
        return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(rng.choices(vocabulary, k=size)))

    items = [(i, text(rng.randrange(18, 60))) for i in range(30)] + [(90, None), (91, "")]
    rows, planted = [(1000, None), (1001, ""), (1002, "w1")], set()
    for doc_id in range(150):
        body = text(rng.choice((30, 200, 3000))).split()
        if doc_id % 3 == 0:
            item_id, item = items[rng.randrange(30)]
            words = [w if rng.random() > 0.1 or doc_id % 2 else "other" for w in item.split()]
            at = rng.randrange(len(body))
            body[at:at] = words
            planted.add((doc_id, item_id))
        rows.append((doc_id, " ".join(body)))
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    kept = remove_leaks(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == len(rows) - len({d for d, _ in found})
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_a_closer_passage_does_not_hide_a_reworded_item(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.sample(vocabulary, 40))) for i in range(20)]
    rows = []
    for item_id, item in items:
        mixed, reworded = item.split(), ["other" if i % 6 == 2 else w for i, w in enumerate(item.split())]
        rng.shuffle(mixed)
        rows.append((item_id, " ".join(rng.choices(vocabulary, k=80) + mixed + rng.choices(vocabulary, k=120) + reworded + rng.choices(vocabulary, k=80))))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_most_items_with_two_in_five_words_changed_are_found(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(15, 60)))) for i in range(100)] + [(200 + i, " ".join(rng.sample(vocabulary, 3))) for i in range(20)]
    rows = []
    for item_id, item in items:
        words = item.split()
        for i in rng.sample(range(len(words)), int(0.4 * len(words)) if item_id < 200 else 0):
            words[i] = rng.choice(vocabulary)
        rows.append((item_id, " ".join(rng.choices(vocabulary, k=150) + words + rng.choices(vocabulary, k=90))))
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(a == b for a, b in found)
    assert len([a for a, _ in found if a < 200]) >= 90 and len([a for a, _ in found if a >= 200]) >= 18


def test_common_words_equal_the_table_method():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices(range(6), k=rng.randrange(12)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]] if not b else _next(row, x, b)
        assert common_words(a, b) == row[-1]


def _next(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[j]))
    return out
