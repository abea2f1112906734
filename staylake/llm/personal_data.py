"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything runs as built-in column functions.  Spark has no function that lists
where a pattern matches, but splitting a text by the pattern gives the gaps
between its matches, and the lengths of gaps and matches add up to positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,at:int,end:int,kind:string,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits of a match pass the Luhn check of payment cards."""
    digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), F.lit(0))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether a bank account number (IBAN) leaves 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    Patterns start only where a run of their characters starts (or the match
    before ended) and don't step back, so that long runs without a match take
    linear time.  ``context`` are words that make the kind likelier when they
    stand shortly before a match; ``sure`` is the score without them.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    context: str
    sure: float


def _length(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


# Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country has them, in one piece or in groups of four.

    The length is part of the pattern, so a word or number that follows is
    never taken for a further group.
    """
    def rest(length):
        groups, left = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    numbers = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}"
                       for length, countries in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write|schreib|écri|correo", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}"), "ip|address|server|host|login", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+",
         lambda m: F.when(_length(m, 12, 19), luhn(m)).otherwise(False), "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: _length(m, 9, 15), "phone|call|tel|mobile|fax|anruf|appel|llam", 0.7),
    Kind("iban", _iban_pattern(), mod_97,
         "iban|account|bank|konto|compte|cuenta", 0.9),
)

NEAR = 40


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans_of(text: Column, kind: Kind, at: int) -> Column:
    """Confirmed matches of one kind in order of their start."""
    def walk(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("position"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def step(state: Column, match: Column) -> Column:
            gap, hit = match["gap"], match["hit"]
            begin = state["position"] + F.length(gap)
            end = begin + F.length(hit)
            near = F.lower(F.right(gap, F.lit(NEAR))).rlike(kind.context)
            score = F.when(near, (1 + kind.sure) / 2).otherwise(kind.sure)
            span = F.struct(begin.alias("start"), F.lit(at).alias("at"), end.alias("end"),
                            F.lit(kind.name).alias("kind"), score.alias("score"))
            return F.struct(end.alias("position"), F.when(
                kind.check(hit), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        pairs = F.arrays_zip(F.slice(found["gaps"], 1, F.size(found["hits"])).alias("gap"), found["hits"].alias("hit"))
        return F.aggregate(pairs, start, step, lambda state: state["spans"])

    parts = F.struct(F.split(text, kind.pattern).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"))
    return F.when(text.rlike(kind.pattern), _let(parts, walk)).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_spans(text: str | Column = "text", kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Column of all spans of personal data in a text, by start, then in the order of ``kinds``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    its place ``at`` in ``kinds`` and a ``score`` from 0 to 1.
    """
    column = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(column, kind, at) for at, kind in enumerate(kinds)]))


def personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents``.

    NULL texts count as empty and have no spans, repeated rows give repeated
    results, rows without a ``doc_id`` keep their NULL, other columns are
    ignored, and an empty table gives an empty result.
    """
    return documents.select("doc_id", personal_spans("text", kinds).alias("spans"))
