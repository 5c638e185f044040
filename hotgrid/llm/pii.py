"""Personal data in texts: patterns propose spans, checksums confirm them, context sets their score.

Everything is a column expression, so the work stays inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.stages import unused_name

# Patterns are written so that Java's matcher needs neither deep recursion nor repeated starts inside one long run
# of characters; they match the same spans as their plain forms in the comments.
_MAIL = "A-Za-z0-9._%+-"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # International bank account numbers, in groups or in one piece
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # Telephone numbers without a country code; only words nearby tell them from other numbers
    "local_phone": r"(?<![0-9A-Za-z.+(-])(?<![0-9][\x20)])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# A text without these can't match; looking for them is cheaper than matching.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Words near a span that support its kind, and how sure a confirmed span of that kind is without them.
CONTEXT = {
    "email": (0.9, r"(?i)mail|contact|write"),
    "ip": (0.6, r"(?i)\bip\b|address|server|host"),
    "card": (0.7, r"(?i)card|visa|credit|payment|pay"),
    "phone": (0.8, r"(?i)phone|call|tel|mobile|fax"),
    "iban": (0.8, r"(?i)iban|bank|account|transfer"),
    "local_phone": (0.3, r"(?i)phone|call|\btel\b|mobile|fax"),
}
LEAST_SCORE = 0.5
REACH = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _mod97(match: Column) -> Column:
    """ISO 7064 check of an account number: moved to the front, letters as 10 to 35, the remainder is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 60), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0),
                       lambda sum_, c: (sum_ * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9]?)$"))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _luhn(F.when(F.length(_digits(match)).between(14, 19), _digits(match)).otherwise("1"))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """All confirmed matches of a kind with their place; code points, end exclusive."""
    pattern = PATTERNS[kind]
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["end"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        # Most matches fail, so only confirmed ones are worth a copy of the array.
        found = F.when(_confirmed(kind, pair["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("end"), found.alias("found"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.aggregate(pairs, start, step)["found"]
    sure, words = CONTEXT[kind]

    def rate(span: Column) -> Column:
        around = F.substring(text, F.greatest(span["start"] - REACH, F.lit(0)) + 1, span["end"] - span["start"] + 2 * REACH)
        score = F.lit(sure) + F.when(around.rlike(words), (1 - sure) * 0.8).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    rated = F.transform(found, rate)
    if kind not in BASE_KINDS:
        rated = F.filter(rated, lambda s: s["score"] >= LEAST_SCORE)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]"), rated).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``pii_spans`` (kind, start, end, score) to every row, by start and then by kind as listed in ``PATTERNS``.

    E-mail and IP addresses, payment cards that pass the Luhn check and
    international telephone numbers always count; bank accounts must pass the
    mod-97 check, and local telephone numbers need a supporting word within 40
    characters. Null and empty texts have no spans. Every repeated row gets its
    own result, and an empty table stays empty. An existing ``pii_spans`` is
    replaced, all other columns are kept.
    """
    order = {kind: i for i, kind in enumerate(PATTERNS)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    key = lambda s: F.struct(s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["kind"].alias("kind"),
                             s["end"].alias("end"), s["score"].alias("score"))
    docs = docs.drop("pii_spans")
    text, *kinds = (unused_name(docs, f"_{name}") for name in ("text", *PATTERNS))
    found = docs.withColumn(text, F.coalesce("text", F.lit("")))
    found = found.withColumns({name: _spans(kind, F.col(text)) for kind, name in zip(PATTERNS, kinds)})
    in_order = F.array_sort(F.transform(F.concat(*kinds), key))
    spans = F.transform(in_order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return found.withColumn("pii_spans", spans).drop(text, *kinds)


def redact(docs: DataFrame) -> DataFrame:
    """Replaces every span of ``pii_spans`` in ``text`` by its kind in brackets, such as ``[EMAIL]``; drops the spans.

    Overlapping spans become one, named for the first. Null texts stay null.
    """
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("kept"))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["kept"], F.substring(text, state["end"] + 1, span["start"] - state["end"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"),
                        F.when(span["start"] >= state["end"], new).otherwise(state["kept"]).alias("kept"))

    cut = F.aggregate("pii_spans", start, step, lambda s: F.concat(s["kept"], F.substring(text, s["end"] + 1, 2**31 - 1)))
    return docs.withColumn("text", F.when(F.size("pii_spans") > 0, cut).otherwise(text)).drop("pii_spans")
