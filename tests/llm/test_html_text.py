"""Main text of pages made up for the test."""

import time

from ridematch.llm.html_text import blocks, extract_main_text


def test_article_stays_and_boilerplate_goes(spark):
    page = ('<head><title>t</title><script>"</p>"</script></head><body><nav><li>m</li></nav><div>Same line</div><div class="ad">ad</div>'
            "<article><h1>T&amp;{0}</h1><p><b>a\n b<br>c<br><p>d &lt;x</p><div class='comments'>no</div></article><footer>f</footer>")
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "x", "plain")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].text == "T&2\n\na b c\n\nd <x" and got[2].n_chars == len(got[2].text)
    assert got[9].text == "" and got[10].text == "plain"


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = "<h1>Title</h1>" + "".join(f"<p>Paragraph {i}</p>" for i in range(10))
    rows = [(i, f"http://a.org/{i}", page) for i in range(1000)]
    rows += [(2000 + i, f"http://b.org/{i}", f"<p>Text {i}</p><div>Same line</div>") for i in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "\n\n".join(["Title", *(f"Paragraph {i}" for i in range(10))])
    assert all(got[i] == whole for i in range(1000)) and got[2001] == "Text 1"


def test_only_whole_names_of_inner_elements_skip_text():
    page = ('<body class="has-sidebar menu"><article class="post comments-open related"><p class="no-ads">a</p><div id=share>b</div>'
            '<div class="box sidebar">c</div><div role="navigation">d</div><p data-class="x" class=\'promo\'>e</p></article></body>')
    assert [text for _, _, text in blocks(page)] == ["a"]


def test_noise_inside_articles_goes():
    noise = ['<div class="comment-list">n</div>', '<div class="cookie-banner">n</div>', '<div class="ad-slot">n</div>', '<p class="share-buttons">n</p>',
             '<ul class="related-posts"><li>n</ul>', '<section id="comments-section"><article class="comment">n</article></section>',
             '<span class="ad"><span>n</span>n</span>', "<iframe>n</iframe>", "<object><p>n</p></object>", "<svg><title>n</title><text>n</text></svg>"]
    for part in noise:
        got = [text for _, _, text in blocks(f'<article><p title="a > b">one</p>{part}<p>two</p></article>')]
        assert got == ["one", "two"], part
    assert [text for _, _, text in blocks("<p>a <span class='ad'>n</span><svg/><b id=x>b</b> c")] == ["a b c"]


def test_repeated_styled_blocks_inside_articles_go(spark):
    page = '<article><h1 class="t">Title</h1><p>Text {0}</p><p>Same words</p><div class="legal"><p>All rights reserved</p></div><div class="body"><p>More {0}</p></div></article>'
    rows = [(i, "http://a.org/", page.format(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Title\n\nText {i}\n\nSame words\n\nMore {i}" for i in range(12)}
    assert extract_main_text(spark.createDataFrame([], got.select("page_id", "url", got.text.alias("html")).schema)).count() == 0


def test_broken_markup_takes_linear_time():
    start = time.process_time()
    for part in ("<a ", "<div>", "</p", "<!-", '<a title="', "<script", "<p><span class=ad>", "<div></p>", "< "):
        blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 60
