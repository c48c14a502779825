"""Source mixing and URL verdicts on small rows made up for the test."""

import random
import time
from urllib.parse import urljoin

import numpy as np

from ridematch.llm.mixing import SEARCHED, fit_budget, mix_sources
from ridematch.llm.url_filter import decoded, judge_urls, resolved


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", None][i % 3]) for i in range(600)] + [(900, None, "a"), (1, "w " * 1, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own) and own[0].source_size == sum(r.size for r in own)
    assert mix_sources(docs.limit(0)).count() == 0


def test_budgets_are_met_as_by_trying_all_sums():
    rng = random.Random(4)
    for case in range(300):
        lengths = sorted(rng.sample(range(0, rng.choice((12, 90, 9000))), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 6) for _ in lengths]
        budget = rng.randrange(sum(n * c for n, c in zip(lengths, counts)) + 2)
        sums = 1
        for n, c in zip(lengths, counts):
            for _ in range(c):
                sums |= sums << n
        best = (sums & (1 << budget + 1) - 1).bit_length() - 1
        take = fit_budget(np.array(lengths), np.array(counts), budget)
        assert (take <= counts).all() and (take >= 0).all() and take @ lengths == best, case


def test_large_budgets_are_met():
    lengths, counts = np.array([40, 700, 901, 20_000]), np.array([3, 90_000, 80_000, 5_000])
    for budget in (SEARCHED * 40 + 1, 99_999_999, 150_000_123):
        take = fit_budget(lengths, counts, budget)
        assert (take <= counts).all() and (take >= 0).all() and take @ lengths == budget


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [(1, "http://A.com/de/1", ""), (2, "http://x.net/1", link % "http://A.com/de/1"), (3, "http://x.net/2", link % "http://x.net/1"),
            (4, "http://b.org/1", link % "http://x.net/2"), (5, None, None), (6, "http://example.org/en/12?q", ""), (7, "http://notexample.org", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].verdict for i in range(1, 8)] == ["block", "block", "block", "allow", "allow", "block", "allow"]
    assert (got[1].host, got[1].path, got[1].rule) == ("a.com", "/de/1", "com/de/") and got[7].rule is None


def test_relative_links_stay_on_their_host(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [(1, "http://a.com/de/1?x=1&y=2", ""), (2, "http://a.com/new", link % "/de/1?x=1&amp;y=2"), (3, "http://b.net/1", link % "/about"), (4, "http://b.net/about", ""),
            (5, "http://c.com/de/2", link % "/about"), (6, "http://c.com/about", ""), (7, "http://c.com/in/x", '<meta http-equiv="refresh" content="0; url=../about">')]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "block", 7: "block"}


def test_links_resolve_as_in_the_standard_library(spark):
    links = ["g", "./g", "g/", "/g", "//h.org/x", "?y", "g?y", "", ".", "./", "..", "../", "../g", "../..", "../../g", "../../../g", "/./g", "/../g", "./../g", "g/./h", "g/../h", "http://h.org/a/../b"]
    base = "http://a.org/b/c/d?q"
    rows = spark.createDataFrame([(base, x) for x in links], "base string, link string")
    assert {r.link: r.got for r in rows.withColumn("got", resolved(rows.link, rows.base)).collect()} == {x: urljoin(base, x) for x in links[:-1]} | {links[-1]: "http://h.org/b"}
    texts = {"a&amp;b": "a&b", "&#47;x&#x2F;": "/x/", "&eacute;&#128512;": "é😀", "a&b=1;c&nope;": "a&b=1;c&nope;", "&amp;amp;": "&amp;", "none": "none"}
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    assert {r.text: r.got for r in rows.withColumn("got", decoded(rows.text)).collect()} == texts


def test_tags_left_open_and_odd_attributes(spark):
    bad = [part * (1_000_000 // len(part)) for part in ("<link ", "<meta x=", '<link rel="', "<link rel=canonical ", "<link " + " " * 999)]
    pages = [(i, f"http://a.net/{i}", html) for i, html in enumerate(bad)]
    pages += [(10, "http://b.com/de/", ""), (11, "http://c.net/", "<LINK title='a > b' HREF = 'http://b.com/de/' rel='nofollow Canonical'>"),
              (12, "http://d.net/", '<link rel="icon" href="http://b.com/de/"><meta name="refresh" content="0;url=http://b.com/de/">')]
    start = time.monotonic()
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: "allow" for i in range(5)} | {10: "block", 11: "block", 12: "allow"} and time.monotonic() - start < 60
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
