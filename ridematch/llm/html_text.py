"""Main text of web pages by a site style tree.

All pages of a host are merged by the tag-and-class path of their blocks. A path whose content
hardly varies over the host's pages has low entropy, so its blocks are dropped as boilerplate.
Pages with the same article count as one there, as they say nothing about what their host repeats.
Inside an article or main element, the tree judges blocks with a class of their own, more leniently;
plain paragraphs and headings stay. Menus, forms, adverts, reader comments and the like never do.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.llm.url_filter import host_and_path

# Possessive quantifiers, and a tag left open reaching to the end, keep the time linear on broken pages.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]++|<""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?+""")
SKIPPED = set("head nav header footer aside form button select dialog".split())
EMBEDDED = set("audio canvas iframe object svg video".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = set("address article blockquote body dd div dl dt fieldset figcaption figure hr html li main ol p pre "
             "section table td th tr ul".split()) | HEADINGS | SKIPPED
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = {"html", "body", "main", "article"}  # hold the text itself, whatever their class says
NOISE = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu|nav|navbar|navigation|"
                   r"newsletter|notices?|pagination|popup|promo|related|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe", re.I)
SHARES = 64
MODIFIER = re.compile(r"(?:has|is|no|non|not|with|without)[-_]", re.I)  # says something about the page, not what the element is


def _names(attributes: str) -> tuple[str, list[str]]:
    """Class of an element, and all its class, id and role names."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
    return found.get("class", ""), " ".join(found.get(a, "") for a in ("class", "id", "role")).split()


def _is_noise(names: list[str], inside: bool) -> bool:
    """Whether a name, or a part of it between hyphens, says that an element is no main text."""
    parts = [part for name in names if not MODIFIER.match(name) for part in re.split("[-_]+", name)]
    return any(NOISE.fullmatch(part) or (part.lower() == "header" and not inside) for part in parts)


def blocks(html: str | None) -> list[tuple[str, str, str]]:
    """Style path, place and text of each block outside skipped elements.

    The place is ``site`` outside articles, ``styled`` inside one under an element with a class, else ``text``.
    """
    out, parts, stack, opened = [], [], [("", "", "site", False)], Counter()  # stack: tag, path, place, skipped

    def close() -> None:
        text = " ".join(markup.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((*stack[-1][1:3], text))

    for token in TOKEN.finditer(html or ""):
        tag = (token[3] or "").lower()
        _, path, place, skipped = stack[-1]
        if not tag:
            if not skipped and not token[1] and token[0][:2] not in ("<!", "<?", "</"):
                parts.append(token[0])
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br" and not skipped:
            parts.append(" ")
        if token[2]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            style, names = _names(token[4])
            inside = place != "site"
            outer = tag in WHOLE and not (tag == "article" and inside)  # an article in an article may be a comment
            hidden = skipped or tag in EMBEDDED or (tag in SKIPPED and not (inside and tag == "header")) or (not outer and _is_noise(names, inside))
            if tag in BLOCKS:
                if stack[-1][0] == "p":
                    opened[stack.pop()[0]] -= 1
                    _, path, place, _ = stack[-1]
                if tag in ("article", "main"):
                    place = "text"
                elif inside and style and tag not in HEADINGS:
                    place = "styled"
                path = f"{path}/{tag}.{style}"[-400:]
            elif not hidden or (tag == "svg" and token[4].endswith("/")):
                continue
            stack.append((tag, path, place, hidden))
            opened[tag] += 1
    close()
    return out


def extract_main_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 3) -> DataFrame:
    """page_id, url, text and n_chars of every page; null or empty html gives an empty text.

    A path is judged only where at least ``least_pages`` blocks of its host's distinct pages have it.
    Inside articles it takes three times as many blocks and a third of the importance to drop one.
    Repeated rows each give their text, other columns are ignored, and no pages give no rows.
    """
    host = host_and_path(F.col("u"))[0]
    rows = pages.select("page_id", "url", "html", F.coalesce("url", F.lit("")).alias("u")).withColumn("host", host).drop("u")

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                all_blocks = blocks(page)
                article = "\n".join(text for _, place, text in all_blocks if place != "site") or page
                found += [(host, article, *block, n) for block, n in Counter(b for b in all_blocks if b[1] != "text").items()]
            yield pd.DataFrame(found, columns=["host", "page", "path", "place", "content", "n"])

    seen = rows.select("host", "html").mapInPandas(nodes, "host string, page string, path string, place string, content string, n long")
    once = seen.select("host", F.xxhash64("page").alias("page"), "path", "place", F.xxhash64("content").alias("content"), "n").distinct()
    each = once.groupBy("host", "path", "place", "content").agg(F.sum("n").alias("n"))
    # Entropy over contents, as a share of the most that so many blocks can have.
    ease = F.when(F.col("place") == "site", 1).otherwise(3)
    trees = each.groupBy("host", "path", "place").agg(F.sum("n").alias("m"), F.sum(F.expr("n * ln(n)")).alias("s")).filter(
        (F.col("m") >= least_pages * ease) & (1 - F.col("s") / (F.col("m") * F.log("m")) < least_importance / ease))
    # Copies of a host's list let its pages spread over many tasks.
    dropped = trees.groupBy(F.col("host").alias("site")).agg(F.collect_set("path").alias("dropped")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = ["\n\n".join(t for path, place, t in blocks(page) if place == "text" or gone is None or path not in gone)
                    for page, gone in zip(batch["html"], batch["dropped"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=text)

    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int"))
    return rows.join(dropped, (F.col("host") == F.col("site")) & (F.col("part") == F.col("share")), "left").select("page_id", "url", "html", "dropped").mapInPandas(
        texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
