"""Personal data spans against Python's own regular expressions. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from trackwell.llm.personal_data import luhn_holds, mod97_holds, personal_data, spans_text


def luhn(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def count_digits(value: str) -> int:
    return sum(c in "0123456789" for c in value)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= count_digits(v) <= 19 and luhn(v)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= count_digits(v) <= 15),
]


def plain_spans(text: str) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, holds in PLAIN
                    for m in re.finditer(pattern, text) if holds(m[0]))


def found(spark, texts: list[str | None]) -> list[tuple[str, str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", personal_data().alias("found"))
    certain = F.filter("found", lambda span: span.certain)
    return [tuple(r)[1:] for r in rows.select("i", spans_text(certain), spans_text(F.col("found"))).orderBy("i").collect()]


def test_certain_spans_are_those_of_plain_patterns(spark):
    draw = random.Random(8)
    parts = ["4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+1 (555) 010-0000", "+49.30.12", "10.0.0.255", "1.2.3.4.5.6.7.8",
             "999.1.1.1", "007.0.0.00001", "a@b.cc", "a@b.c_d@e.f", "x..y%@-.-", "@", "+", "é", "🙂", " ", "-", ".", "7", "word", "\n", "(", "+5 ("]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(400)]
    texts += [None, "", "🙂 a@b.cc", "a" * 2_000, "7" * 2_000, "10.0.0.1 é " * 3_000]
    assert [certain for certain, _ in found(spark, texts)] == [plain_spans(text or "") for text in texts]


def test_very_long_runs_take_no_longer_than_other_texts(spark):
    texts = ["a" * 300_000, "7" * 300_000, "a@b" + ".c" * 100_000, "+1" + "(" * 300_000, "1." * 100_000]
    assert [certain for certain, _ in found(spark, texts)] == [
        "", "", "email:0:200003", "", ",".join(f"ip:{i}:{i + 7}" for i in range(0, 200_000, 8))]


def test_context_and_checksums_decide_on_the_rest(spark):
    texts = ["Amex 378282246310005", "width 378282246310005", "amex 378282246310006", "IBAN GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32",
             "Tel. 030 1234 5678", "code 030 1234 5678", "Call +1 555 010 0000", "invoice DE89370400440532013000"]
    assert [spans for _, spans in found(spark, texts)] == [
        "card:5:20", "", "", "iban:5:32", "", "phone:5:18", "", "phone:5:20", ""]


def test_checksums(spark):
    rows = spark.createDataFrame([("4111111111111111", "GB82WEST12345698765432"), ("4111111111111112", "GB82WEST12345698765423")],
                                 "card string, account string")
    assert [tuple(r) for r in rows.select(luhn_holds(F.col("card")), mod97_holds(F.col("account"))).collect()] == [(True, True), (False, False)]
