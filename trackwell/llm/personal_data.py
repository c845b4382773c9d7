"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is one DataFrame expression, so texts never leave the JVM. All
repeats in the patterns are possessive: they neither backtrack nor recurse, so
the work grows with the length of a text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5
BLOCK = 256

# Words next to numbers that are no personal data, whatever their checksum says.
OTHER_NUMBERS = "isbn|issn|invoice|order|serial|version|sku|tracking|rechnung|factura|facture"


class Kind(NamedTuple):
    """``certain`` spans are always reported, ``possible`` ones if their score reaches ``MIN_SCORE``."""

    name: str
    pattern: str
    certain: Callable[[Column], Column]
    possible: Callable[[Column], Column]
    score: float
    words: str


def _always(value: Column) -> Column:
    return F.lit(True)


def _never(value: Column) -> Column:
    return F.lit(False)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def luhn_holds(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def mod97_holds(account: Column) -> Column:
    """Whether a bank account number leaves 1 modulo 97, its first four characters last and letters read as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def read(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), read) == 1


def _card(shortest: int, longest: int) -> Callable[[Column], Column]:
    return lambda value: _bind(_digits(value), lambda digits: F.when(
        F.length(digits).between(shortest, longest), luhn_holds(digits)).otherwise(False))


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "A-Za-z0-9._%+-"

KINDS = [
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, _never, 0.9,
         "mail|contact|kontakt|contacto"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), _never, 0.6, r"\bip\b|address|host|server"),
    # Payment cards have 16 to 19 digits; older ones of 13 to 15 need a word that names them.
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card(16, 19), _card(13, 15), 0.4,
         "card|visa|amex|mastercard|karte|tarjeta|carte"),
    # International numbers start with a plus; local ones need a word that names them.
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9+.-])\(?[0-9]{2,5}+\)?[ /-][0-9]{3,4}+[ -]?[0-9]{3,5}+(?![0-9-])",
         lambda value: value.startswith("+") & F.length(_digits(value)).between(8, 15),
         lambda value: ~value.startswith("+") & F.length(_digits(value)).between(8, 12), 0.3,
         r"phone|\btel|call|fax|mobil|handy|llame|móvil|appel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+)(?![A-Za-z0-9])", _never,
         lambda value: mod97_holds(F.replace(value, F.lit(" "), F.lit(""))), 0.7, "iban|account|konto|cuenta|compte"),
]


def _running(steps: Column, start: Column) -> Column:
    """``start`` and the running totals after it: one value more than ``steps``."""
    return F.aggregate(steps, F.array(start), lambda done, step: F.concat(done, F.array(F.element_at(done, -1) + step)))


def _running_totals(steps: Column) -> Column:
    """Running totals of a long array, summed in blocks so that no long array is copied for every element."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
                         lambda block: F.slice(steps, block * BLOCK + 1, BLOCK))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, step: total + step))
        starts = F.slice(_running(sums, F.lit(0)), F.lit(1), F.size(sums))
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.slice(_running(block, start), F.lit(2), F.size(block))))
    return _bind(blocks, joined)


_SPANS = "array<struct<kind:string,start:int,end:int,certain:boolean,score:double>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind, in order. The text between the matches gives their places and their nearby words."""
    pattern = F.lit(kind.pattern)

    def placed(found: Column, between: Column) -> Column:
        steps = F.transform(found, lambda value, i: F.length(between[i])
                            + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))

        def judged(start: Column, i: Column) -> Column:
            value = found[i]
            context = F.lower(F.concat_ws(" ", F.right(between[i], F.lit(CONTEXT_BEFORE)), F.left(between[i + 1], F.lit(CONTEXT_AFTER))))
            score = (F.lit(kind.score) + F.when(context.rlike(kind.words), CONTEXT_WEIGHT).otherwise(0)
                     - F.when(context.rlike(OTHER_NUMBERS), CONTEXT_WEIGHT).otherwise(0))
            certain = kind.certain(value)
            return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                            certain.alias("certain"),
                            F.when(certain | kind.possible(value), F.least(F.lit(1.0), score)).otherwise(0.0).alias("score"))
        return _bind(steps, lambda steps: F.transform(_running_totals(steps), judged))

    spans = _bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _bind(F.split(text, kind.pattern, -1), lambda between: placed(found, between)))
        .otherwise(F.array().cast(_SPANS)))
    return F.filter(spans, lambda span: span.certain | (span.score >= MIN_SCORE))


def personal_data(text: str = "text") -> Column:
    """All spans of personal data in a text, as an array of ``kind, start, end, certain, score``.

    Spans are ordered by kind (as in ``KINDS``) and place; ``start`` and ``end`` (exclusive) count characters from 0.
    A null or empty text has none. Spans of one kind never overlap, those of different kinds may.
    """
    return _bind(F.coalesce(text, F.lit("")), lambda whole: F.concat(*(_spans(whole, kind) for kind in KINDS)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
