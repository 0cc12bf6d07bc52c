"""Personal data in texts: found by pattern, confirmed by checksum, weighed by context.

Everything is a column expression. Spans count code points and exclude their end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which words may support it.
CONTEXT = 40
# Spans below this score are dropped.
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of the text, 19 at most, satisfy the Luhn check."""
    padded = F.lpad(_digits(value), 20, "0")
    total = F.lit(0)
    for i in range(20):
        digit = F.substring(padded, i + 1, 1).cast("int")
        total = total + (digit if i % 2 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 when its rearranged digits are divided by 97."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        letter = F.ascii(character) - 55
        number = F.when(letter >= 10, letter).otherwise(F.ascii(character) - 48)
        return (rest * F.when(letter >= 10, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


# Characters of an account number by country, registered or in use.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_LENGTHS.items())


def _count_between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """``marker`` is a text, or a pattern, that every match contains; texts without it are not searched.

    ``score`` is what a confirmed match is worth; one of the ``words`` shortly
    before it adds 0.4. Patterns start only where a run of their characters
    starts or where the last match ended, so long runs are read once.

    With ``step``, the pattern takes only so many characters and its first group
    looks ahead at the whole match: what looks like one hides none that starts inside it.
    """

    name: str
    marker: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str
    step: int = 0

    def taken(self, found: Column) -> Column:
        """The part of a match after which the search goes on."""
        return F.substring(found, 1, self.step) if self.step else found


KINDS = (
    Kind(
        "email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.6, "mail|contact|write",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda v: ~v.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"), 0.6, "address|host|server",
    ),
    Kind(
        "card", r"(?:[0-9][ -]?){11}[0-9]", r"[0-9](?:[ -]?[0-9])++",
        lambda v: _count_between(v, 12, 19) & passes_luhn(v), 0.6, "card|visa|payment",
    ),
    Kind(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: _count_between(v, 9, 15), 0.6, "phone|call|tel|fax",
    ),
    Kind(
        "iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}",
        passes_mod_97, 0.6, "iban|account|bank", step=2,
    ),
    Kind(
        "local_phone", r"[0-9]{3}-[0-9]{4}", r"(?<![0-9+(-])(?<![0-9)-] )\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True), 0.2, "phone|call|tel|fax|mobile",
    ),
)

# Positions are carried along in blocks of this size, so that very many matches stay cheap.
_BLOCK = 256
# Characters in a piece of text that is cut; cutting reads a piece from its start.
_PIECE = 4096


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row and not again wherever it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _fold(numbers: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``start``, then its combination with each leading part of the array."""
    return F.aggregate(numbers, F.array(start), lambda done, n: F.concat(done, F.array(combine(F.element_at(done, -1), n))))


def _before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of a non-empty array, zero combined with all those before it."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK),
    )
    whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
    return F.flatten(
        F.zip_with(
            blocks, _fold(whole, F.lit(0), combine),
            lambda block, start: F.when(block.isNotNull(), F.slice(_fold(block, start, combine), 1, F.size(block))).otherwise(F.array().cast("array<int>")),
        )
    )


def _with_spans(docs: DataFrame, text: str, into: str, order: int, kind: Kind) -> DataFrame:
    """Add to the array column ``into`` the confirmed spans of one kind."""
    value = F.coalesce(F.col(text), F.lit(""))
    marked = value.contains(kind.marker) if kind.marker in ("@", "+") else value.rlike(kind.marker)
    pattern = F.lit(kind.pattern)
    docs = docs.withColumn("_found", F.when(marked, F.regexp_extract_all(value, pattern, F.lit(1 if kind.step else 0))))
    docs = docs.withColumn("_between", F.when(F.size("_found") > 0, F.split(value, pattern, -1)))

    def taken(found: Column) -> Column:
        return F.coalesce(kind.taken(found), F.lit(""))

    def spans(lengths: Column) -> Column:
        # Every match has a character at least, so the last CONTEXT places reach far enough back.
        tails = F.zip_with("_found", "_between", lambda m, b: F.substring(F.concat(b, taken(m)), -CONTEXT, CONTEXT))
        places = F.arrays_zip(F.col("_found").alias("found"), F.col("_between").alias("between"), _before_each(lengths, lambda a, n: a + n).alias("start"))
        return _once(tails, lambda tail: F.transform(F.filter(places, lambda p: p["found"].isNotNull()), lambda place, i: span(place, i, tail)))

    def span(place: Column, i: Column, tail: Column) -> Column:
        found, start = place["found"], place["start"] + F.length(place["between"])
        earlier = F.array_join(F.slice(tail, F.greatest(i - CONTEXT, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT))), "")
        near = F.lower(F.substring(F.concat(earlier, place["between"]), -CONTEXT, CONTEXT)).rlike(kind.words)
        return F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), (start + F.length(found)).alias("end"), F.lit(kind.name).alias("kind"),
            F.when(kind.confirm(found), F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)).otherwise(0.0).alias("score"),
        )

    lengths = F.zip_with("_found", "_between", lambda m, b: F.length(taken(m)) + F.length(b))
    confirmed = F.filter(_once(lengths, spans), lambda s: s["score"] >= LEAST_SCORE)
    return docs.withColumn(into, F.when(F.size("_found") > 0, F.concat(into, confirmed)).otherwise(F.col(into))).drop("_found", "_between")


_SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string,score:double>>"


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii_spans") -> DataFrame:
    """``docs`` with the spans of personal data of each whole text in column ``into``.

    A span has its start, end, kind and score, and spans are sorted by start, then
    by kind as listed in ``KINDS``. Spans of different kinds may overlap, and so may
    two account numbers that both pass their check. A null text has none. Every row
    stays; a column called ``into`` is replaced, and so are ``_found`` and ``_between``.
    Time grows in proportion to the text and its matches.
    """
    docs = docs.withColumn(into, F.array().cast(_SPANS))
    for order, kind in enumerate(KINDS):
        docs = _with_spans(docs, text, into, order, kind)
    return docs.withColumn(into, F.array_sort(into))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Spans that overlap are replaced as one, named by the first. Null texts stay null.
    """
    found = find_personal_data(docs, text, "_spans")

    def masked(pieces: Column) -> Column:
        def cut(start: Column, stop: Column) -> Column:
            first = F.floor(start / _PIECE).cast("int")
            parts = F.transform(
                F.slice(pieces, first + 1, F.floor((stop - 1) / _PIECE).cast("int") - first + 1),
                lambda piece, i: F.substring(
                    piece, F.greatest(start - (first + i) * _PIECE, F.lit(0)) + 1,
                    stop - F.greatest(start, (first + i) * _PIECE),
                ),
            )
            return F.when(stop > start, F.array_join(parts, "")).otherwise("")

        # A span that starts before an earlier one ends belongs to that one.
        reached = _once(F.transform("_spans", lambda s: s["end"]), lambda ends: _before_each(ends, lambda a, b: F.greatest(a, b)))
        shown = F.zip_with("_spans", reached, lambda s, end: F.when(
            s["start"] >= end, F.concat(cut(end, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        ).otherwise(""))
        return F.concat(F.array_join(shown, ""), cut(F.array_max(F.transform("_spans", lambda s: s["end"])), F.length(text)))

    pieces = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return found.withColumn(text, F.when(F.size("_spans") > 0, _once(pieces, masked)).otherwise(F.col(text))).select(docs.columns)
