"""Property checks of the cleaning rules against plain-Python statements of them."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.functions import cleaning

TEXT = st.text(alphabet=st.sampled_from(list("0123456789 +<>%.-abnulyrsYN")), max_size=12)


def _digits(s: str | None) -> int | None:
    if s is None:
        return None
    digits = "".join(ch for ch in s if ch.isdigit())
    if not digits or int(digits) > 2**31 - 1:
        return None
    return int(digits)


def _key(*parts: str | None) -> str | None:
    if any(p is None for p in parts):
        return None
    return hashlib.sha256("".join(parts).encode("utf-8")).hexdigest()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)),
                min_size=1, max_size=40))
def test_digits_sentinel_and_keys(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(
        cleaning.digits_to_int(F.col("a")).alias("digits"),
        cleaning.nullify_sentinel(F.col("a")).alias("clean"),
        cleaning.surrogate_key("a", "b").alias("key"),
    ).collect()
    for (a, b), got in zip(rows, out):
        assert got.digits == _digits(a)
        assert got.clean == (None if a == "null" else a)
        assert got.key == _key(a, b)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=130)), min_size=1,
                max_size=40))
def test_age_bracket_bands(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(cleaning.age_bracket(F.col("age"))).collect()]

    def expected(a):
        if a is None:
            return None
        if 18 <= a <= 25:
            return "Youngsters"
        if 26 <= a <= 45:
            return "Working class"
        if 46 <= a <= 59:
            return "Middle age"
        if a >= 61:
            return "Senior citizen"
        return None

    assert got == [expected(a) for a in ages]


def test_status_with_other_white_space_counts_as_charged_off(spark):
    from creditloom.functions.cleaning import is_charged_off
    rows = spark.createDataFrame([("Charged Off\t",), ("\n DEFAULT ",), ("Current",)], "s string")
    assert [r[0] for r in rows.select(is_charged_off(rows["s"])).collect()] == [True, True, False]
