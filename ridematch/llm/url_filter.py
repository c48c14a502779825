"""Judge URLs by host and path rules, and carry blocks over redirects and canonical links.

Pages joined by such links are aliases: a block of one reaches all that no rule allows.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.session import reliable_checkpoint

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Whole tags first, quoted values included; possessive quantifiers keep the time linear on broken pages.
LINK_TAGS = r"""(?i)<(?:link|meta)\s(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
A_TO_Z = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url):
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(u, instr(u, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), *A_TO_Z)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def decoded(text):
    """``text`` with its character references (``&amp;``, ``&#38;``, ``&#x26;``) replaced."""
    names = F.from_json(F.lit(json.dumps({k[:-1]: v for k, v in html5.items() if k.endswith(";")})), "map<string,string>")

    def replaced(part):
        name = F.regexp_extract(part, r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z][a-zA-Z0-9]*);", 1)
        digits = F.regexp_extract(name, r"^#[xX]?(.*)", 1)
        code = F.when(name.rlike("^#[xX]"), F.conv(digits, 16, 16)).otherwise(F.conv(digits, 10, 16))
        point = F.conv(code, 16, 10).cast("int")
        valid = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
        value = F.when(name.startswith("#"), F.when(valid, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))).when(name != "", F.try_element_at(names, name))
        return F.coalesce(F.concat(value, F.regexp_replace(part, "^[^;]*;", "")), F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.when(F.instr(text, "&") == 0, text).otherwise(F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), replaced), "")))


def resolved(link, base):
    """Absolute form of ``link`` on a page at ``base``, without fragment; null for a relative link without an absolute base.

    Scheme and host are lower-cased, dot segments are followed and an empty path is ``/``, so that equal addresses are equal texts.
    """
    def part(url, group: int):
        return F.regexp_extract(url, r"^(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?", group)

    scheme, host, path, query = (part(link, i) for i in range(1, 5))
    own_host = link.rlike(r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?//")
    at = part(base, 3)
    full = F.when(own_host | path.startswith("/"), path).when(path == "", at).otherwise(F.concat(F.regexp_extract(F.concat(F.lit("/"), F.ltrim(at, F.lit("/"))), "^.*/", 0), path))
    steps = F.split(F.regexp_replace(full, "^/", ""), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(
        step == ".", done).otherwise(F.concat(done, F.array(step))))
    clean = F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(full.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise(""))
    asked = F.when(~own_host & (path == "") & (query == ""), part(base, 4)).otherwise(query)
    known = F.when(scheme != "", scheme).otherwise(part(base, 1))
    where = F.when(own_host, host).otherwise(part(base, 2))
    return F.when((scheme != "") & ~own_host, F.regexp_replace(link, "#.*", "")).when(
        (known != "") & (where != ""), F.concat(F.translate(known, *A_TO_Z), F.lit("://"), F.translate(where, *A_TO_Z), clean, asked))


def _attribute(tag, name: str):
    """Value of an attribute of ``tag``, without quotes; empty if it has none."""
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", 1)
    return F.trim(F.regexp_replace(value, """^["']|["']$""", ""))


def link_target(tag):
    """Where a canonical ``link`` or a refreshing ``meta`` tag points; empty for other tags."""
    canonical = F.array_contains(F.split(F.lower(_attribute(tag, "rel")), r"\s+"), "canonical")
    refresh = F.lower(_attribute(tag, "http-equiv")) == "refresh"
    moved = F.regexp_extract(_attribute(tag, "content"), r"""(?i)url\s*+=\s*+["']?+([^"'\s]++)""", 1)
    return F.when(F.lower(F.substring(tag, 2, 4)) == "link", F.when(canonical, _attribute(tag, "href"))).otherwise(F.when(refresh, moved))


def components(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node, for undirected edges (a, b).

    Each round takes the least label of all neighbours, then follows that label one step.
    """
    both = reliable_checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        least = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = reliable_checkpoint(least.join(jump, "label", "left").select("node", "old", F.least("label", "next").alias("label")))
        if new.filter("old != label").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, the longest fitting rule and the verdict of every page.

    A page without a rule is blocked if an alias is blocked by a rule, else allowed. Links are
    read from the whole html and resolved against the page's url; null urls and null html have none.
    Repeated rows each get their verdict, other columns are ignored, and no pages give no rows.
    """
    found = pages.select("page_id", F.coalesce("url", F.lit("")).alias("u"), F.coalesce("html", F.lit("")).alias("html"))
    host, path = host_and_path(F.col("u"))
    found = found.withColumns({"host": host, "path": path})
    rule = verdict = F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (F.concat(F.lit("."), "host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    judged = found.withColumns({"rule": rule, "own": verdict, "node": F.coalesce(resolved(F.col("u"), F.col("u")), F.regexp_replace("u", "#.*", ""))})
    tags = judged.select(F.col("node").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK_TAGS), F.lit(0))).alias("tag"))
    links = tags.select("a", link_target(F.col("tag")).alias("b")).filter("b != ''")
    links = reliable_checkpoint(links.withColumn("b", decoded(F.col("b"))).withColumn("b", resolved(F.col("b"), F.col("a"))).filter("a != b and a != ''").distinct())
    out = judged.drop("html", "u")
    if links.isEmpty():
        return out.select("page_id", "host", "path", "rule", F.coalesce("own", F.lit("allow")).alias("verdict"))
    groups = components(links)
    blocked = groups.join(out.filter("own = 'block'").select("node").distinct(), "node").select("label").distinct()
    aliases = groups.join(blocked, "label").select("node", F.lit("block").alias("alias"))
    return out.join(aliases, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "alias", F.lit("allow")).alias("verdict"))
