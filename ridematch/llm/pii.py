"""Find personal data in texts with DataFrame functions only.

Patterns propose spans, checksums (Luhn, mod 97) confirm them, and words shortly before a span
raise its score. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive groups and look-behinds keep every search linear in the text's length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CONTEXT = r"(?i)mail|contact|phone|call|card|visa|account|iban|address|host"
BLOCK = 128


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod97(text: Column) -> Column:
    """Remainder of an account number by the mod-97 rule; 1 is valid."""
    moved = F.concat(F.substring(text, 5, 64), F.substring(text, 1, 4))

    def step(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda t, c: F.when(c == "", t).otherwise(step(t, c)))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _spans(text: Column, kind: str, pattern: str, valid, base: float) -> Column:
    """Valid matches of ``pattern`` as structs; sums by blocks keep many matches cheap."""

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                           lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("len"),
                                                 m.alias("text"), F.right(g, F.lit(40)).alias("before")))

        def positioned(s: Column) -> Column:
            both = F.transform(s, lambda x: x["gap"] + x["len"])

            def with_blocks(lengths: Column) -> Column:
                sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
                                   lambda b: _total(F.slice(lengths, b * BLOCK + 1, BLOCK)))
                return _let(F.struct(lengths.alias("l"), sums.alias("b")), lambda t: F.transform(s, lambda x, i: F.struct(
                    F.lit(kind).alias("kind"),
                    (_total(F.slice(t["b"], 1, F.floor(i / BLOCK).cast("int")))
                     + _total(F.slice(t["l"], (F.floor(i / BLOCK) * BLOCK + 1).cast("int"), i % BLOCK))
                     + x["gap"]).alias("start"),
                    x["len"].alias("len"), x["text"].alias("text"),
                    F.when(x["before"].rlike(CONTEXT), base + 0.2).otherwise(F.lit(base)).alias("score"))))

            return _let(both, with_blocks)

        return F.when(F.size(found) > 0, _let(steps, positioned))

    placed = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.filter(F.coalesce(placed, F.array()), lambda s: valid(s["text"]))


def find_personal_data(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add one array of spans (kind, start, len, text, score) per kind to every row.

    Null texts count as empty and give empty arrays; repeated rows are each scanned.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    count = lambda t: F.length(_digits(t))
    return texts.select(
        "*",
        _spans(value, "email", EMAIL, lambda t: F.lit(True), 0.8).alias("pii_email"),
        _spans(value, "ip", IP, lambda t: t.rlike(OCTETS), 0.7).alias("pii_ip"),
        _spans(value, "card", CARD, lambda t: count(t).between(16, 19) & F.call_function("luhn_check", _digits(t)), 0.8).alias("pii_card"),
        _spans(value, "phone", PHONE, lambda t: count(t).between(8, 15), 0.6).alias("pii_phone"),
        _spans(value, "iban", IBAN, lambda t: _mod97(t) == 1, 0.8).alias("pii_iban"),
    )


def personal_data_digest(documents: DataFrame) -> DataFrame:
    """Counts per kind, and the spans written as ``kind:start:end``, for each document."""
    found = find_personal_data(documents.select("doc_id", "text"))
    written = lambda *kinds: F.array_join(F.transform(F.concat(*(F.col(f"pii_{k}") for k in kinds)), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), (s["start"] + s["len"]).cast("string"))), ",")
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *(F.size(f"pii_{k}").cast("long").alias(f"n_{k}") for k in base),
        F.sha2(written(*base), 256).alias("base_sha256"), written(*base, "iban").alias("spans"))
