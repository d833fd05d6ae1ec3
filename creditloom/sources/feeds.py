"""Raw feeds of the lending platform and how to read them.

Each feed arrives as one file per table with a fixed, flat, fully nullable
schema.  The schema is declared, never inferred: for CSV the columns bind by
position (header names are ignored) and an unparsable value becomes NULL while
the row survives; for Parquet the declared schema pins the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, F, D = StringType(), IntegerType(), FloatType(), DateType()

# Declared raw schemas, in feed column order, under the raw abbreviated names.
CUSTOMERS = _schema(
    ("cust_id", S), ("mem_id", S), ("fst_name", S), ("lst_name", S),
    ("prm_status", S), ("age", I), ("state", S), ("country", S),
)
ACCOUNTS = _schema(
    ("acc_id", S), ("mem_id", S), ("loan_id", S), ("grade", S), ("sub_grade", S),
    ("emp_title", S), ("emp_length", S), ("home_ownership", S), ("annual_inc", I),
    ("verification_status", S), ("tot_hi_cred_lim", I), ("application_type", S),
    ("annual_income_joint", I), ("verification_status_joint", S),
)
INVESTORS = _schema(
    ("investor_loan_id", S), ("loan_id", S), ("investor_id", S), ("loan_funded_amt", I),
    ("investor_type", S), ("age", S), ("state", S), ("country", S),
)
DEFAULTERS = _schema(
    ("loan_id", S), ("mem_id", S), ("def_id", S), ("delinq_2yrs", I), ("delinq_amnt", I),
    ("pub_rec", I), ("pub_rec_bankruptcies", I), ("inq_last_6mths", I),
    ("total_rec_late_fee", I), ("hardship_flag", S), ("hardship_type", S),
    ("hardship_length", I), ("hardship_amount", F),
)
PAYMENTS = _schema(
    ("loan_id", S), ("mem_id", S), ("latest_transaction_id", S), ("funded_amnt_inv", I),
    ("total_pymnt_rec", F), ("installment", F), ("last_pymnt_amnt", F),
    ("last_pymnt_d", D), ("next_pymnt_d", D),
)
LOANS = _schema(
    ("loan_id", S), ("mem_id", S), ("acc_id", S), ("loan_amt", I), ("fnd_amt", I),
    ("term", S), ("interest", S), ("installment", F), ("issue_date", D),
    ("loan_status", S), ("purpose", S), ("title", S), ("disbursement_method", S),
)
STATUS_UPDATES = StructType([
    StructField("update_id", LongType(), False),
    StructField("loan_id", S, False),
    StructField("mem_id", S, True),
    StructField("loan_status", S, True),
    StructField("total_pymnt_rec", F, True),
    StructField("last_pymnt_amnt", F, True),
    StructField("last_pymnt_d", D, True),
    StructField("as_of_date", D, False),
    StructField("received_at", TimestampType(), False),
])

# Feed name -> declared schema.  The six loan-book feeds plus the status change feed.
FEEDS: dict[str, StructType] = {
    "loan_customer_data": CUSTOMERS,
    "account_details": ACCOUNTS,
    "loan_investors": INVESTORS,
    "loan_defaulters": DEFAULTERS,
    "loan_payment": PAYMENTS,
    "loan_details": LOANS,
    "loan_status_updates": STATUS_UPDATES,
}
LOAN_BOOK_FEEDS = tuple(name for name in FEEDS if name != "loan_status_updates")


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw feed inside a landing folder."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read one raw feed with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read permissively with a header
    row that is skipped, columns bound by position; Parquet columns are bound
    by name and cast to the declared types by the reader.
    """
    declared = schema or FEEDS[name]
    path = feed_path(source_dir, name, fmt)
    if fmt == "csv":
        return spark.read.csv(path, schema=declared, header=True, mode="PERMISSIVE",
                              enforceSchema=True)
    return spark.read.schema(declared).format(fmt).load(path)


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export at an explicit path with the feed's declared schema."""
    return spark.read.csv(path, schema=FEEDS[name], header=True, mode="PERMISSIVE",
                          enforceSchema=True)
