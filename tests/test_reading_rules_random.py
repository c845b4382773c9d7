"""Numeric reading rules against Python's decimal module on random text.

The values are random strings made up for the test: plain integers, decimals,
signs, padding, exponents and junk.
"""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from trackwell.functions import values as V

DECIMAL_SHAPE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _random_text(rng: random.Random) -> str:
    kind = rng.randrange(8)
    digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 12)))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 6)))
    sign = rng.choice(["", "", "-", "+"])
    if kind == 0:
        return sign + digits
    if kind == 1:
        return f"{sign}{digits}.{frac}"
    if kind == 2:
        return f"{sign}.{frac or '5'}"
    if kind == 3:
        return f"  {sign}{digits[:4]}.5 "
    if kind == 4:
        return f"{digits[:3]}e{rng.randint(0, 3)}"
    if kind == 5:
        return rng.choice(["NA", "nan", "", "None", "<NA>", "1,5", "--1", "1.2.3", "x"])
    if kind == 6:
        return f"{sign}{rng.randint(0, 3)}.{rng.choice(['5', '50', '25', '75', '675', '005'])}"
    return f"{sign}{rng.choice(['2147483647', '2147483648', '99999999.995', '12.5', '13.5'])}"


def _expected_int(text: str):
    t = text.strip(V.WHITESPACE)
    if t in V.MISSING_TOKENS:
        return "missing"
    if not DECIMAL_SHAPE.fullmatch(t):
        return None
    value = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return value if INT_MIN <= value <= INT_MAX else None


def _expected_distance(text: str):
    t = text.strip(V.WHITESPACE)
    if t in V.MISSING_TOKENS:
        return "missing"
    if not DECIMAL_SHAPE.fullmatch(t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 8 else None


def test_numeric_rules_match_decimal_reference(spark):
    rng = random.Random(2024)
    texts = list({_random_text(rng) for _ in range(3000)})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    steps = V.rounded_integer("t")
    distance = V.rounded_decimal("t", 10, 2)
    rows = df.select("t", steps.missing.alias("m"), steps.parsed.alias("i"),
                     distance.parsed.alias("d")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want_int = _expected_int(r.t)
        want_dist = _expected_distance(r.t)
        if want_int == "missing":
            assert r.m and r.i is None and r.d is None, r.t
            continue
        assert not r.m, r.t
        assert r.i == want_int, (r.t, r.i, want_int)
        assert r.d == want_dist, (r.t, r.d, want_dist)


MDY = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
CLOCK = re.compile(r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])")


def _calendar(text: str):
    import datetime as dt

    month, day, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _expected_day(text: str):
    t = text.strip(V.WHITESPACE)
    if t in V.MISSING_TOKENS:
        return "missing"
    return _calendar(t) if MDY.fullmatch(t) else None


def _expected_night(text: str):
    t = text.strip(V.WHITESPACE)
    if t in V.MISSING_TOKENS:
        return "missing"
    match = CLOCK.fullmatch(t)
    if not match:
        return None
    hour, minute, second = int(match.group(2)), int(match.group(3)), int(match.group(4))
    if not (1 <= hour <= 12 and minute <= 59 and second <= 59):
        return None
    return _calendar(match.group(1))


def test_date_rules_match_calendar_reference(spark):
    rng = random.Random(99)

    def part(low, high, pad):
        value = rng.randint(low, high)
        return f"{value:02d}" if pad and rng.random() < 0.5 else str(value)

    days, nights = set(), set()
    for _ in range(1500):
        date = (f"{part(0, 13, True)}/{part(0, 32, True)}/"
                f"{rng.choice(['0000', '0999', '2016', '2024', '2026', '9999', '26', '20261'])}")
        days.add(rng.choice([date, f" {date} ", date + "x", "junk", "NA"]))
        clock = f"{part(0, 13, True)}:{part(0, 61, True)}:{part(0, 61, True)}"
        nights.add(rng.choice([f"{date} {clock} {rng.choice(['AM', 'PM', 'am', 'pM', 'XM'])}",
                               date, f"{date} {clock}"]))
    df = spark.createDataFrame([(d,) for d in days], "t string")
    for r in df.select("t", V.mdy_date("t").parsed.alias("p")).collect():
        want = _expected_day(r.t)
        assert r.p == (None if want == "missing" else want), (r.t, r.p, want)
    df = spark.createDataFrame([(n,) for n in nights], "t string")
    for r in df.select("t", V.mdy_clock_date("t").parsed.alias("p")).collect():
        want = _expected_night(r.t)
        assert r.p == (None if want == "missing" else want), (r.t, r.p, want)


def test_dates_are_parsed_once_and_have_no_year_zero(spark):
    rows = spark.createDataFrame([("1/2/0000", "1/2/0000 1:00:00 AM"), ("1/2/0001", "1/2/0001 1:00:00 AM"), ("NA", " ")],
                                 "day string, clock string")
    for rule in (V.mdy_date("day"), V.mdy_clock_date("clock")):
        assert rule.parsed_sql.count("try_to_") == 1
        found = rows.select(rule.parsed.cast("string"), rule.missing, rule.malformed).collect()
        assert [tuple(row) for row in found] == [(None, False, True), ("0001-01-02", False, False), (None, True, False)]
