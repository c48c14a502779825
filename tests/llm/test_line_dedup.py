import random

from ridematch.llm import line_dedup
from ridematch.llm.line_dedup import remove_repeated_lines
from ridematch.llm.stored import stored


def brute_force(rows):
    """Compare every line with all earlier ones."""
    lines = [(d, i, set(line.lower().split())) for d, t in sorted(rows, key=lambda r: r[0]) for i, line in enumerate((t or "").split("\n"))]
    gone = {}
    for at, (d, i, words) in enumerate(lines):
        if words and any(100 * len(w & words) >= 80 * len(w | words) for _, _, w in lines[:at]):
            gone.setdefault(d, []).append(i)
    return gone


def test_lines_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(900)]
    base = [rng.choices(vocabulary, k=k) for k in (1, 2, 3, 4, 5, 6, 9, 14, 25, 60, 200) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "\n\n")]
    for doc_id in range(3, 80):
        lines = []
        for words in rng.choices(base, k=4):
            words = list(words)
            for _ in range(rng.choice((0, 1, 2, len(words) // 10, len(words) // 6))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines)))
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, words string, id int")
    found = {r.doc_id: r for r in remove_repeated_lines(documents).collect()}
    expected = brute_force(rows)
    assert {d: r.removed_lines for d, r in found.items() if r.removed_lines} == expected
    for d, text in rows:
        kept = None if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if i not in expected.get(d, ()))
        assert found[d].text == kept
    assert remove_repeated_lines(documents.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_repeat(spark):
    rows = [(1, "Les.\nAnd so.\n\n漢字仮名交じり文"), (2, "and so.\nLes.\n\nLes was"), (3, "漢字仮名交じり文\nAnd so on.\nLes.")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "\nLes was", 3: "And so on."}


def test_disk_holds_no_row_for_each_word(spark, monkeypatch):
    """Lines that share words but are not similar must not be written once for each of those words."""
    sizes = []

    def counted(rows):
        kept = stored(rows)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(line_dedup, "stored", counted)
    rng = random.Random(8)
    text = "\n".join(" ".join(rng.sample([f"w{i}" for i in range(60)], 20)) for _ in range(50))
    assert line_dedup.repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 0
    assert max(sizes) <= 50
