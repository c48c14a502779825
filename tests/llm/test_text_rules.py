"""Personal data and quality rules against plain Python versions; all texts are made up for the test."""

import hashlib
import re

from ridematch.llm import pii, quality_rules

TEXTS = [None, "", "mail a.b@x.org_c@y.com é d@z", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.2.3.4", "+1 (499) 555-6503 +12",
         "card 4111 1111-1111 1111, 4111111111111112", "é" * 50 + "a@b.c " * 700, "GB82WEST12345698765432", "a" * 20000]


def luhn(s):
    d = [int(c) for c in reversed(s)]
    return sum(d[::2] + [sum(divmod(2 * x, 10)) for x in d[1::2]]) % 10 == 0


def plain(text):
    n = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(n(m)) <= 19 and luhn(n(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(n(m)) <= 15)]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0]))


def test_spans_equal_plain_search(spark):
    rows = pii.personal_data_digest(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = plain(TEXTS[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), (row, expected)
    assert next(r.spans for r in rows if r.doc_id == 7) == "iban:0:22"


def test_measures_and_bits(spark):
    texts = [None, "", "a b c a b c d", "x\n\nx\ny #|", " ".join(f"w{i}" for i in range(60))]
    got = {r.doc_id: r for r in quality_rules.apply_rules(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].n_words for i in range(5)] == [0, 0, 7, 4, 60]
    assert got[2].n_repeat_words == 6 and got[3].n_dup_lines == 1 and got[3].n_symbols == 2
    assert [got[i].kept for i in range(5)] == [False, False, False, False, True]
