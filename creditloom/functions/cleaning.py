"""Column expressions that clean raw feed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Casts use ``try_cast`` so that a
malformed value becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SENTINEL = "null"


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Expand abbreviated names; columns keep their order and unnamed ones their names."""
    return df.withColumnsRenamed(mapping)


def nullify_sentinel(c: Column, token: str = SENTINEL) -> Column:
    """A whole cell equal to ``token`` (case-sensitive) becomes NULL."""
    return F.nullif(c, F.lit(token))


def string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def digits_to_int(c: Column) -> Column:
    """Keep only the digits and read them as an int: ``10+ years`` is 10, ``n/a`` NULL."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("int")


def parse_percent(c: Column) -> Column:
    """Drop every ``%`` and read the rest as a float; ``13.49%`` is 13.49, not 0.1349."""
    return F.trim(F.regexp_replace(c, "%", "")).try_cast("float")


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined with no separator.

    Any NULL part gives a NULL key, and because there is no separator,
    (``ab``, ``c``) and (``a``, ``bc``) give the same key.
    """
    return F.sha2(key_source(*cols), 256)


def key_source(*cols: str | Column) -> Column:
    """The bytes that a surrogate key is the hash of; unlike the hash, they compress well."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(*parts).cast("binary")


def packed_key(key: Column) -> Column:
    """A surrogate key in half the bytes, for shuffles; any other text is kept behind 33 zero bytes."""
    return _packed(key, 64)


def join_key(key: Column) -> Column:
    """What tells surrogate keys apart in a join: 128 bits of the hash, or any other text in full.

    Even among billions of keys, two hashes that agree in 128 bits are not to be expected.
    """
    return _packed(key, 32)


def _packed(key: Column, digits: int) -> Column:
    plain = F.concat(F.unhex(F.lit("00" * 33)), key.cast("binary"))
    hex_digits = (F.length(key) == 64) & (F.translate(key, "0123456789abcdef", "") == "")
    return F.when(hex_digits, F.unhex(F.substring(key, 1, digits))).otherwise(plain)


def unpacked_key(packed: Column) -> Column:
    """The text that ``packed_key`` was given."""
    return F.when(F.octet_length(packed) == 32, F.lower(F.hex(packed))).otherwise(
        F.substring(packed, 34, 2**31 - 1).cast("string"))


def hash_text(c: Column) -> Column:
    """Lower-case hex SHA-256 of a text value; NULL stays NULL."""
    return F.sha2(c.cast("string"), 256)


@dataclass(frozen=True)
class AgeBand:
    low: int
    high: int | None
    label: str


# Age brackets as the pipeline codes them.  Age 60 falls in no band.
CODED_AGE_BANDS = (
    AgeBand(18, 25, "Youngsters"),
    AgeBand(26, 45, "Working class"),
    AgeBand(46, 59, "Middle age"),
    AgeBand(61, None, "Senior citizen"),
)

# Age brackets as the business documentation states them.
DOCUMENTED_AGE_BANDS = (
    AgeBand(18, 25, "Youngsters"),
    AgeBand(26, 35, "Working class"),
    AgeBand(36, 45, "Middle Age"),
    AgeBand(46, None, "Senior Citizen"),
)


def age_bracket(age: Column, bands: tuple[AgeBand, ...] = CODED_AGE_BANDS) -> Column:
    """First band containing the age; NULL for no band or a NULL age."""
    expr = None
    for band in bands:
        cond = age >= band.low if band.high is None else age.between(band.low, band.high)
        expr = F.when(cond, band.label) if expr is None else expr.when(cond, band.label)
    return expr


def payment_month(last_payment_date: Column, fallback: str = "2022-04") -> Column:
    """``yyyy-MM`` of the last payment, or a fixed month when nothing was paid."""
    return F.coalesce(F.date_format(last_payment_date, "yyyy-MM"), F.lit(fallback))


def issue_month(issue_date: Column) -> Column:
    """``yyyyMM`` of the issue date, the month used by every campaign report."""
    return F.date_format(issue_date, "yyyyMM")


def normalized_status(c: Column) -> Column:
    """Loan status without white space at its ends and lower-cased, for comparisons."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


CHARGED_OFF_STATUSES = ("charged off", "default")


def is_charged_off(status: Column) -> Column:
    return normalized_status(status).isin(*CHARGED_OFF_STATUSES)
