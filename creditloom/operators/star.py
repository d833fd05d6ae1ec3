"""The star schema: five dimensions around the loan fact, and the joins over it.

The fact resolves each loan's five dimension keys by natural ids.  Every join
is an inner equi-join, so NULL never matches; a missing match drops the loan
and several matches repeat it.  No side is broadcast by hint: every dimension
grows with the number of loans, so the choice is left to adaptive execution,
which broadcasts a side only after measuring it at run time and otherwise
shuffles both sides on the join keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from creditloom.functions.cleaning import issue_month, join_key, packed_key, unpacked_key
from creditloom.operators import dimensions as dims
from creditloom.sources.feeds import read_feed

FACT_KEYS = ("investor_loan_key", "payment_key", "loan_defaulter_key", "account_key", "customer_key")
FACT_SCHEMA = StructType([
    *[StructField(name, StringType()) for name in FACT_KEYS],
    *[StructField(name, IntegerType()) for name in ("loan_amount", "funded_amount", "term_months")],
    *[StructField(name, FloatType()) for name in ("interest", "installment")],
    StructField("issue_date", DateType()),
    *[StructField(name, StringType()) for name in (
        "loan_status", "purpose", "title", "disbursement_method")],
])
FACT_COLUMNS = tuple(FACT_SCHEMA.names)


def build_fact_loan(
    loans: DataFrame,
    customer: DataFrame,
    account: DataFrame,
    investor_loan: DataFrame,
    loan_defaulter: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """One fact row per loan row and one matching row of each dimension."""
    return unpacked_keys(join_fact_loan(loans, customer, account, investor_loan, loan_defaulter,
                                        payment))


def join_fact_loan(
    loans: DataFrame,
    customer: DataFrame,
    account: DataFrame,
    investor_loan: DataFrame,
    loan_defaulter: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """The rows of ``build_fact_loan`` with packed keys, for a further shuffle.

    Loans meet their customers first.  All other dimensions hold the loan id,
    so the rows are shuffled on it once and for all four.  Their other ids are
    compared with ``between``: as a second equality they would be part of the
    join keys, and each join would shuffle all rows anew.  Surrogate keys
    travel in half their length.  Inner joins make the order irrelevant to
    the result.
    """
    def keyed(dimension: DataFrame, key: str, *ids: str) -> DataFrame:
        return packed_keys(dimension.select(
            key, *(F.col(c).alias(f"{key}_{c}") for c in ("loan_id", *ids))))

    rows = loans.join(packed_keys(customer.select("customer_key", "member_id")), "member_id")
    for dimension, key, ids in (
        (payment, "payment_key", ("member_id",)),
        (loan_defaulter, "loan_defaulter_key", ("member_id",)),
        (account, "account_key", ("member_id", "account_id")),
        (investor_loan, "investor_loan_key", ()),
    ):
        same = [F.col(c).between(F.col(f"{key}_{c}"), F.col(f"{key}_{c}")) for c in ids]
        rows = rows.join(keyed(dimension, key, *ids),
                         [F.col("loan_id") == F.col(f"{key}_loan_id"), *same])
    return rows.select(*FACT_COLUMNS)


def packed_keys(table: DataFrame) -> DataFrame:
    """A star table with its surrogate keys in half their length, for joins and shuffles.

    Keys that are not text, such as those that carry a delivery with them, stay as they are.
    """
    return table.withColumns({c: packed_key(F.col(c)) for c in FACT_KEYS
                              if (c, "string") in table.dtypes})


def join_keys(table: DataFrame) -> DataFrame:
    """A star table with its surrogate keys cut to what a join needs, for rows that lose them after it."""
    return table.withColumns({c: join_key(F.col(c)) for c in FACT_KEYS
                              if (c, "string") in table.dtypes})


def unpacked_keys(rows: DataFrame) -> DataFrame:
    """Rows with their surrogate keys as text again."""
    return rows.withColumns({c: unpacked_key(F.col(c)) for c in FACT_KEYS
                             if (c, "binary") in rows.dtypes})


@dataclass(frozen=True)
class Star:
    """The five silver dimensions and the loan fact, as lazy DataFrames."""

    customer: DataFrame
    account: DataFrame
    investor_loan: DataFrame
    loan_defaulter: DataFrame
    payment: DataFrame
    fact: DataFrame

    def with_fact(self, fact: DataFrame) -> Star:
        return Star(self.customer, self.account, self.investor_loan, self.loan_defaulter,
                    self.payment, fact)


class StoredStar(Star):
    """A star whose tables are opened when first used, so a report lists only the files it reads."""

    def __init__(self, tables: dict[str, Callable[[], DataFrame]]):
        object.__setattr__(self, "_tables", tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        df = self._tables[name]()
        object.__setattr__(self, name, df)
        return df

    def with_fact(self, fact: DataFrame) -> StoredStar:
        return StoredStar(self._tables | {"fact": lambda: fact})


def star_from_dimensions(
    loans: DataFrame,
    customer: DataFrame,
    account: DataFrame,
    investor_loan: DataFrame,
    loan_defaulter: DataFrame,
    payment: DataFrame,
) -> Star:
    fact = build_fact_loan(loans, customer, account, investor_loan, loan_defaulter, payment)
    return Star(customer, account, investor_loan, loan_defaulter, payment, fact)


def star_from_feeds(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    at: dt.datetime | None = None,
    customer_spec: dims.DimensionSpec = dims.CUSTOMER,
    payment_spec: dims.DimensionSpec = dims.PAYMENT,
) -> Star:
    """Build the whole star lazily from the raw feeds of one landing folder."""

    def feed(name: str) -> DataFrame:
        return read_feed(spark, source_dir, name, fmt)

    return star_from_dimensions(
        dims.clean_loans(feed("loan_details"), at),
        dims.build_dimension(feed("loan_customer_data"), customer_spec, at),
        dims.dim_account(feed("account_details"), at),
        dims.dim_investor_loan(feed("loan_investors"), at),
        dims.dim_loan_defaulter(feed("loan_defaulters"), at),
        dims.build_dimension(feed("loan_payment"), payment_spec, at),
    )


# Dimension columns each star join brings along; keys are joined, not kept twice.
CUSTOMER_COLUMNS = ("member_id", "first_name", "last_name", "premium_status", "age", "state",
                    "country", "age_bracket")
DEFAULTER_COLUMNS = ("delinquency_2yrs", "public_records", "public_record_bankruptcies",
                     "total_received_late_fee")
ACCOUNT_COLUMNS = ("employment_length", "home_ownership", "annual_income")


def star_rows(
    star: Star,
    customer: bool = True,
    defaulter: bool = False,
    account: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Fact rows inner-joined on surrogate keys to the chosen dimensions.

    A NULL key drops a row; a key held by several dimension rows repeats it.
    ``dated`` drops rows without an issue date before any join, so the filter
    reaches the scan side of the fact.  Rows meet on short forms of the keys,
    so whole keys are moved only for those who read them afterwards.
    """
    rows = star.fact
    if dated:
        rows = rows.where(F.col("issue_date").isNotNull())
    joined = [(key, name, columns) for chosen, key, name, columns in (
        (defaulter, "loan_defaulter_key", "loan_defaulter", DEFAULTER_COLUMNS),
        (customer, "customer_key", "customer", CUSTOMER_COLUMNS),
        (account, "account_key", "account", ACCOUNT_COLUMNS)) if chosen]
    short = {key: f"{key}_short" for key, *_ in joined}
    rows = packed_keys(rows.withColumns({short[key]: join_key(F.col(key)) for key in short}))
    for key, name, columns in joined:
        dimension = getattr(star, name).select(join_key(F.col(key)).alias(short[key]), *columns)
        rows = rows.join(dimension, short[key])
    return unpacked_keys(rows.drop(*short.values()))


# View names under which the star is exposed to SQL; two dimensions get shorter names.
VIEW_NAMES = {
    "customer": "dim_customer",
    "account": "dim_account",
    "investor_loan": "dim_investor",
    "loan_defaulter": "dim_defaulter",
    "payment": "dim_payment",
    "fact": "fact_loan",
}


def star_views(star: Star) -> dict[str, DataFrame]:
    """Register the six star tables as temporary views for ``spark.sql`` users."""
    views = {}
    for attr, view in VIEW_NAMES.items():
        df = getattr(star, attr)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views


def latest_issue_year(fact: DataFrame) -> Column:
    """The greatest issue year in the fact, as a scalar subquery column."""
    return fact.select(F.year(F.max("issue_date"))).scalar()


def recent_years(fact: DataFrame, n: int = 2) -> DataFrame:
    """Fact rows issued in the last ``n`` calendar years present in the data.

    The latest year is taken from the data, not from today, as a scalar
    subquery: a single value, never a join against the fact.  It bounds the
    date itself, so the scan skips files and row groups of earlier years.
    """
    first_year = F.year(F.max("issue_date")) - F.lit(n - 1)
    first_day = fact.select(F.make_date(first_year, F.lit(1), F.lit(1))).scalar()
    return fact.where(F.col("issue_date") >= first_day)


def month_of(col: str = "issue_date") -> Column:
    return issue_month(F.col(col))
