"""Personal data in texts: patterns propose, checksums confirm, context words adjust the score.

Everything is a DataFrame expression. The patterns start only where a run of
their characters starts and never give characters back, so their time is
linear in the text, also on very long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table


@dataclass(frozen=True)
class Kind:
    """``marker`` is text that every match holds; ``score`` is before context words add to it."""

    name: str
    pattern: str
    marker: str
    score: float
    context: str


_MAIL = "A-Za-z0-9._%+-"
# Lengths of international bank account numbers, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.8,
         "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, "address|host|server|client|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", "", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.6, "phone|call|tel|mobil|fax"),
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_ACCOUNTS})\b", "", 0.8,   # the look ahead passes over prose
         "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social security"),
)
MIN_SCORE = 0.5
CONTEXT_SCORE = 0.2
CONTEXT_CHARS = 40   # looked at on either side of a span

_BLOCK = 256         # matches collected at once
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _remainder_97(value: Column) -> Column:
    """The check number of an account number: its digits, letters as 10 to 35, modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    return {
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": size.between(16, 19) & F.call_function("luhn_check", digits),
        "phone": size.between(8, 15),
        "iban": _remainder_97(value) == 1,
    }.get(kind, F.lit(True))


def _running(n: Column, state: Column, step, item: str):
    """Goes through ``range(n)`` in order and collects what ``step(at, i)`` gives: the next ``at`` and an item.

    Appending copies an array, so items are collected in blocks and the blocks joined at the end.
    """
    def one(s: Column, i: Column) -> Column:
        at, found = step(s["at"], i)
        return F.struct(at.alias("at"), F.array_append(s["out"], found).alias("out"))

    def block(s: Column, b: Column) -> Column:
        inner = F.aggregate(F.sequence(b * _BLOCK, F.least(b * _BLOCK + _BLOCK, n) - 1),
                            F.struct(s["at"].alias("at"), F.array().cast(f"array<{item}>").alias("out")), one)
        return F.transform(F.array(inner), lambda x: F.struct(
            x["at"].alias("at"), F.array_append(s["out"], x["out"]).alias("out")))[0]

    start = F.struct(state.alias("at"), F.array().cast(f"array<array<{item}>>").alias("out"))
    return F.aggregate(F.sequence(F.lit(0), F.floor((n - 1) / _BLOCK).cast("int")), start, block,
                       lambda s: F.struct(s["at"].alias("at"), F.flatten(s["out"]).alias("out")))


def _spans(text: Column, kind: Kind, found: Column, gaps: Column) -> Column:
    """Places and scores of the confirmed matches; ``gaps`` are the lengths between matches."""
    def place(at: Column, i: Column) -> tuple[Column, Column]:
        start = at + F.get(gaps, i)
        end = start + F.length(F.get(found, i))
        return end, F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))

    placed = _running(F.size(found), F.lit(0), place, "struct<start:int,end:int,value:string>")["out"]

    def scored(x: Column) -> Column:
        near = F.substring(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                           x["end"] - x["start"] + 2 * CONTEXT_CHARS)
        more = F.when(F.lower(near).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        (F.lit(kind.score) + more).alias("score"))

    confirmed = F.filter(placed, lambda x: _confirmed(kind.name, x["value"]))
    return F.when(F.size(found) > 0, F.filter(F.transform(confirmed, scored), lambda x: x["score"] >= MIN_SCORE)
                  ).otherwise(F.array()).cast(_SPANS)


def find_personal_data(docs: DataFrame, text_column: str = "text", into: str = "personal_data") -> DataFrame:
    """Adds the column ``into``: an array of ``(kind, start, end, score)``.

    Sorted by kind in the order of ``KINDS``, then start; places count code
    points from 0, ends are exclusive. Matches of one kind don't overlap,
    those of different kinds may. A null or empty text has none. A column of
    ``docs`` with that name is replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != into]
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(F.struct(*own).alias("row"), text.alias("text"))
    empty = F.array().cast("array<string>")
    for k in KINDS:
        rows = rows.withColumn(k.name, F.when(
            F.contains("text", F.lit(k.marker)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))
        ).otherwise(empty))
    rows = rows.select("*", *[
        F.when(F.size(k.name) > 0, F.transform(F.split("text", k.pattern, -1), F.length))
        .otherwise(F.array().cast("array<int>")).alias(f"{k.name}_gaps") for k in KINDS])
    spans = F.concat(*[_spans(F.col("text"), k, F.col(k.name), F.col(f"{k.name}_gaps")) for k in KINDS])
    return rows.select("row", spans.alias(into)).select("row.*", into)


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    Of overlapping spans, the first by place is named and all are removed.
    """
    text, spans = F.col(f"`{text_column}`"), "personal_data"
    while spans in docs.columns:
        spans = f"_{spans}"
    by_place = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                            .otherwise(b["end"] - a["end"]))

    def cut(at: Column, i: Column) -> tuple[Column, Column]:
        x = F.get("by_place", i)
        return F.greatest(at, x["end"]), F.when(x["start"] >= at, F.concat(
            F.substring(text, at + 1, x["start"] - at), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")

    found = find_personal_data(docs, text_column, spans)
    found = found.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), by_place.alias("by_place"))
    text = F.col("row")[text_column]
    parts = F.when(F.size("by_place") > 0, _running(F.size("by_place"), F.lit(0), cut, "string"))
    redacted = F.concat(F.array_join("parts.out", ""), F.substring(text, F.col("parts.at") + 1, F.length(text)))
    return found.withColumn("parts", parts).select(*[
        (F.coalesce(redacted, text) if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of e-mail addresses, IP addresses, cards and phones of every document, and all spans."""
    main = ("email", "ip", "card", "phone")
    found = find_personal_data(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in main],
        F.sha2(_listed(_of_kinds(spans, *main)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))
