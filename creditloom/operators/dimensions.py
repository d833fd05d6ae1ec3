"""Raw feed to silver dimension: rename, clean, stamp and key in one projection.

Every dimension build is a single ``select`` over the scan, so it never
shuffles: at any scale it runs as one map-only stage that streams the feed
through whole-stage code generation.  The six near-identical builds are one
builder driven by six specs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import (
    CODED_AGE_BANDS,
    DOCUMENTED_AGE_BANDS,
    AgeBand,
    age_bracket,
    digits_to_int,
    nullify_sentinel,
    parse_percent,
    payment_month,
    string_columns,
    surrogate_key,
)

Derived = Callable[[dict[str, Column]], Column]


@dataclass(frozen=True)
class DimensionSpec:
    """How one raw feed becomes a silver table.

    ``renames`` maps raw to silver names (others keep theirs); ``parsers``
    rewrite a silver column in place; ``key`` lists the silver columns hashed
    into the surrogate key; ``before_stamp`` and ``after_stamp`` are derived
    columns placed around ``ingestion_date``.
    """

    feed: str
    table: str
    renames: dict[str, str]
    key_name: str
    key: tuple[str, ...]
    sentinel: bool = False
    parsers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    before_stamp: tuple[tuple[str, Derived], ...] = ()
    after_stamp: tuple[tuple[str, Derived], ...] = ()
    key_last: bool = False
    partition_by: tuple[str, ...] = ()


def stamp(at: dt.datetime | None = None) -> Column:
    """Load time: one timestamp per query, or a fixed one for repeatable runs."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def build_dimension(raw: DataFrame, spec: DimensionSpec, at: dt.datetime | None = None) -> DataFrame:
    """Apply a spec to a raw feed; one output row per input row, repeats kept."""
    strings = string_columns(raw)
    cols: dict[str, Column] = {}
    for raw_name in raw.columns:
        c = F.col(f"`{raw_name}`")
        if spec.sentinel and raw_name in strings:
            c = nullify_sentinel(c)
        silver = spec.renames.get(raw_name, raw_name)
        if silver in spec.parsers:
            c = spec.parsers[silver](c)
        cols[silver] = c
    feed_cols = [c.alias(name) for name, c in cols.items()]
    key = surrogate_key(*[cols[k] for k in spec.key]).alias(spec.key_name)
    before = [fn(cols).alias(name) for name, fn in spec.before_stamp]
    after = [fn(cols).alias(name) for name, fn in spec.after_stamp]
    body = feed_cols + before + [stamp(at).alias("ingestion_date")] + after
    return raw.select(*(body + [key] if spec.key_last else [key] + body))


CUSTOMER = DimensionSpec(
    feed="loan_customer_data",
    table="dim_customer",
    renames={"cust_id": "customer_id", "mem_id": "member_id", "fst_name": "first_name",
             "lst_name": "last_name", "prm_status": "premium_status"},
    key_name="customer_key",
    key=("customer_id", "member_id", "age", "state"),
    before_stamp=(("age_bracket", lambda c: age_bracket(c["age"], CODED_AGE_BANDS)),),
    partition_by=("country", "state"),
)

ACCOUNT = DimensionSpec(
    feed="account_details",
    table="dim_account",
    renames={"acc_id": "account_id", "mem_id": "member_id", "emp_title": "employment_title",
             "emp_length": "employment_length", "annual_inc": "annual_income",
             "tot_hi_cred_lim": "total_high_credit_limit"},
    key_name="account_key",
    key=("member_id", "account_id", "loan_id"),
    sentinel=True,
    parsers={"employment_length": digits_to_int},
)

INVESTOR_LOAN = DimensionSpec(
    feed="loan_investors",
    table="dim_investor_loan",
    renames={"loan_funded_amt": "loan_funded_amount"},
    key_name="investor_loan_key",
    key=("investor_loan_id", "loan_id", "investor_id"),
    partition_by=("country", "state"),
)

LOAN_DEFAULTER = DimensionSpec(
    feed="loan_defaulters",
    table="dim_loan_defaulter",
    renames={"mem_id": "member_id", "def_id": "defaulter_id", "delinq_2yrs": "delinquency_2yrs",
             "delinq_amnt": "delinquency_amount", "pub_rec": "public_records",
             "pub_rec_bankruptcies": "public_record_bankruptcies",
             "inq_last_6mths": "inquiry_last_6months",
             "total_rec_late_fee": "total_received_late_fee"},
    key_name="loan_defaulter_key",
    key=("member_id", "loan_id", "defaulter_id"),
    sentinel=True,
)

PAYMENT = DimensionSpec(
    feed="loan_payment",
    table="dim_payment",
    renames={"mem_id": "member_id", "funded_amnt_inv": "funded_amount_investor",
             "total_pymnt_rec": "total_payment_received", "last_pymnt_amnt": "last_payment_amount",
             "last_pymnt_d": "last_payment_date", "next_pymnt_d": "next_payment_d"},
    key_name="payment_key",
    key=("member_id", "loan_id", "latest_transaction_id"),
    after_stamp=(("year_month", lambda c: payment_month(c["last_payment_date"])),),
    partition_by=("year_month",),
)

LOAN = DimensionSpec(
    feed="loan_details",
    table="clean_loans",
    renames={"mem_id": "member_id", "acc_id": "account_id", "loan_amt": "loan_amount",
             "fnd_amt": "funded_amount", "term": "term_months"},
    key_name="loan_key",
    key=("member_id", "loan_id", "loan_amount"),
    sentinel=True,
    parsers={"term_months": digits_to_int, "interest": parse_percent},
    key_last=True,
)

# The five stored dimensions, in load order.
DIMENSIONS = (CUSTOMER, ACCOUNT, INVESTOR_LOAN, LOAN_DEFAULTER, PAYMENT)


def documented_customer_spec(bands: tuple[AgeBand, ...] = DOCUMENTED_AGE_BANDS) -> DimensionSpec:
    """Customer dimension under the documented rules: other age bands, key without customer_id."""
    return replace(
        CUSTOMER,
        key=("member_id", "age", "state"),
        before_stamp=(("age_bracket", lambda c: age_bracket(c["age"], bands)),),
    )


def documented_payment_spec() -> DimensionSpec:
    """Payment dimension under the documented rules: ``null`` text becomes NULL before keying."""
    return replace(PAYMENT, sentinel=True)


def dim_customer(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, CUSTOMER, at)


def dim_account(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, ACCOUNT, at)


def dim_investor_loan(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, INVESTOR_LOAN, at)


def dim_loan_defaulter(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, LOAN_DEFAULTER, at)


def dim_payment(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, PAYMENT, at)


def clean_loans(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return build_dimension(raw, LOAN, at)
