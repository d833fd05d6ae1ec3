"""Profiling, validation and reconciliation of feeds and tables.

Every check is an aggregation that runs where the data lies: one pass per
table, partial counts combined on the map side, and one small row per check
at the end.  No check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions import scorecard as sc


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


# --- Profiling ------------------------------------------------------------------------


def column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: values present and missing; one scan per table.

    The text ``null`` is a value here; only real NULLs count as missing.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(c).alias(f"c{i}") for i, c in enumerate(_cols(df))])
        pairs = F.array(*[F.struct(F.lit(col).alias("column_name"),
                                   F.col(f"c{i}").alias("non_null_count"))
                          for i, col in enumerate(df.columns)])
        frames.append(counts.select(F.lit(name).alias("table_name"), "__rows",
                                    F.inline(pairs)))
    out = _union(frames)
    return out.select("table_name", "column_name", "non_null_count",
                      (F.col("__rows") - F.col("non_null_count")).alias("null_count"))


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity; NULLs are equal in grouping."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias("__copies"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per table, as delivered."""
    frames = []
    for name, df in tables.items():
        frames.append(_row_groups(df).agg(
            F.sum("__copies").alias("total_rows"),
            F.count_if(F.col("__copies") > 1).alias("repeated_distinct_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                 "repeated_distinct_rows",
                 F.coalesce(F.col("total_rows") - F.col("distinct_rows"), F.lit(0))
                 .cast("bigint").alias("extra_copies")))
    return _union(frames)


FEED_RULES = ("null_first_column", "repeated_rows", "repeated_first_column", "unknown_loan")


def feed_validation(tables: dict[str, DataFrame], loans_raw: DataFrame,
                    loan_table: str = "loan_details") -> DataFrame:
    """Missing ids, repeated rows, repeated ids and unknown loans, per feed.

    Each feed is grouped once on all its columns; the first three rules are
    read from those groups.  Unknown loans of every feed are found with one
    anti join: the distinct (feed, loan_id) pairs of all feeds against the
    loan feed's distinct ids, so each side shuffles at most one row per loan
    id and task, however many feeds there are.
    """
    spark = loans_raw.sparkSession
    frames = []
    for name, df in tables.items():
        first = F.col(f"`{df.columns[0]}`")
        stats = _row_groups(df).agg(
            F.coalesce(F.sum(F.when(first.isNull(), F.col("__copies"))), F.lit(0))
            .alias("null_first_column"),
            F.coalesce(F.sum("__copies") - F.count(F.lit(1)), F.lit(0)).alias("repeated_rows"),
            (F.count(first) - F.count_distinct(first)).alias("repeated_first_column"),
        )
        frames.append(stats.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(r).alias("rule"),
                                        F.col(r).cast("bigint").alias("violations"))
                               for r in FEED_RULES[:3]]))))
    with_loans = [name for name, df in tables.items()
                  if "loan_id" in df.columns and name != loan_table]
    known = loans_raw.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    unknown = _union(
        tables[name].select(F.lit(name).alias("table_name"), "loan_id") for name in with_loans
    ).where(F.col("loan_id").isNotNull()).distinct().join(known, "loan_id", "left_anti") \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    frames.append(names.join(unknown, "table_name", "left").select(
        "table_name", F.lit("unknown_loan").alias("rule"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations")))
    return _union(frames)


# --- Loading checks -------------------------------------------------------------------

# Loading rules of the loan feed, in the order they are checked.
QUARANTINE_RULES = (
    ("missing_loan_id", lambda: F.col("loan_id").isNull()),
    ("missing_member_id", lambda: F.col("member_id").isNull()),
    ("missing_issue_date", lambda: F.col("issue_date").isNull()),
    ("bad_term", lambda: F.col("term_months").isNull()),
    ("bad_interest", lambda: F.col("interest").isNull()),
    ("funded_above_amount", lambda: F.col("funded_amount") > F.col("loan_amount")),
)


def quarantine_reason() -> Column:
    """The first failing rule of a cleaned loan row, NULL when it passes."""
    expr = None
    for name, failed in QUARANTINE_RULES:
        cond = F.coalesce(failed(), F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def annotate_quarantine(loans: DataFrame) -> DataFrame:
    reason = quarantine_reason()
    return loans.withColumn("reason", reason).withColumn("quarantined",
                                                          F.col("reason").isNotNull())


FACT_JOIN_ORDER = (
    ("no_investor", "investor", ("loan_id",)),
    ("no_payment", "payment", ("loan_id", "member_id")),
    ("no_defaulter", "defaulter", ("loan_id", "member_id")),
    ("no_account", "account", ("loan_id", "member_id", "account_id")),
    ("no_customer", "customer", ("member_id",)),
)


def fact_reconciliation(loans: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Loans that never reach the fact, with the first join none of their rows survives.

    A loan row survives a chain of inner joins exactly when it has a match
    in each of them, so each row gets one existence flag per join (a left
    join against the distinct match keys, which cannot repeat rows), and the
    number of leading joins it survives.  A loan reaches the fact when one
    of its rows survives all five.
    """
    rows = loans.where(F.col("loan_id").isNotNull()).select(
        "loan_id", "member_id", "account_id").distinct()
    depth = None
    for i, (_, dim_name, keys) in enumerate(FACT_JOIN_ORDER):
        flag = f"__has_{dim_name}"
        present = dims[dim_name].select(*keys).where(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct() \
            .withColumn(flag, F.lit(True))
        rows = rows.join(present, list(keys), "left")
        ok = F.col(flag).isNotNull()
        depth = F.when(~ok, i) if depth is None else depth.when(~ok, i)
    depth = depth.otherwise(len(FACT_JOIN_ORDER))
    per_loan = rows.groupBy("loan_id").agg(F.max(depth).alias("depth"))
    reasons = F.array(*[F.lit(r) for r, _, _ in FACT_JOIN_ORDER])
    return per_loan.where(F.col("depth") < len(FACT_JOIN_ORDER)).select(
        "loan_id", F.element_at(reasons, F.col("depth") + 1).alias("reason"))


def surrogate_key_collisions(dims: dict[str, tuple[DataFrame, str, tuple[str, ...]]]) -> DataFrame:
    """Key values that several distinct natural-id tuples share.

    ``dims`` maps a table name to (dimension, key column, key parts).
    """
    frames = []
    for name, (df, key, parts) in dims.items():
        tuples = df.where(F.col(key).isNotNull()).select(key, *parts).distinct()
        frames.append(tuples.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_tuples"))
                      .where(F.col("distinct_tuples") > 1)
                      .select(F.lit(name).alias("table_name"),
                              F.col(key).alias("key_value"), "distinct_tuples"))
    return _union(frames)


def funding_reconciliation(loans_raw: DataFrame, investors_raw: DataFrame) -> DataFrame:
    """Loans whose distinct investor shares do not add up to the funded amount."""
    funded = loans_raw.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.max("fnd_amt").cast("bigint").alias("funded_amount"))
    invested = investors_raw.distinct().groupBy("loan_id").agg(
        F.sum(F.col("loan_funded_amt").cast("bigint")).alias("invested_amount"),
        F.count(F.lit(1)).alias("investor_lines"))
    rows = funded.where(F.col("funded_amount").isNotNull()).join(invested, "loan_id", "left")
    inv = F.coalesce(F.col("invested_amount"), F.lit(0).cast("bigint"))
    return rows.select(
        "loan_id", "funded_amount", inv.alias("invested_amount"),
        (F.col("funded_amount") - inv).alias("gap"),
        F.coalesce(F.col("investor_lines"), F.lit(0).cast("bigint")).alias("investor_lines"),
    ).where(F.col("funded_amount") != F.col("invested_amount"))


# --- Gold validation ------------------------------------------------------------------

SCORE_RANGE = (Decimal("147.5"), Decimal("3112.5"))
CAMPAIGN_SUBCOUNTS = ("total_premium_borrowers", "total_late_borrowers", "total_home_owners",
                      "total_derogatory_borrowers")
CAMPAIGN_GRAIN = ("state", "employment_length", "age_bracket", "year_month")


def campaign_checks(campaign: DataFrame, grain: tuple[str, ...] = CAMPAIGN_GRAIN,
                    subcounts: tuple[str, ...] = CAMPAIGN_SUBCOUNTS,
                    total: str = "total_borrowers") -> DataFrame:
    """Violations of a campaign table: rows that share their grain, and counts above the total."""
    over = reduce(lambda a, b: a | b,
                  [F.coalesce(F.col(c) > F.col(total), F.lit(False)) for c in subcounts])
    # One pass over the campaign table: rows per grain value and rows over their total.
    per_grain = campaign.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(over).alias("over"))
    return _checks(per_grain.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
        .alias("campaign_grain_unique"),
        F.coalesce(F.sum("over"), F.lit(0)).alias("campaign_subcount_le_total")))


def score_checks(score: DataFrame, score_range: tuple[Decimal, Decimal] = SCORE_RANGE) -> DataFrame:
    """Violations of a score table: scores missing, out of range, or not matching their grade."""
    s = F.col("loan_score")
    low, high = F.lit(score_range[0]), F.lit(score_range[1])
    return _checks(score.agg(
        F.count_if(s.isNull()).alias("score_present"),
        F.count_if(s.isNotNull() & ((s < low) | (s > high))).alias("score_in_range"),
        F.count_if(s.isNotNull() & ~F.col("loan_final_grade").eqNullSafe(sc.final_grade(s)))
        .alias("grade_matches_score")))


def _checks(counts: DataFrame) -> DataFrame:
    """One row of named counts as a row per check."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
        for n in counts.columns])))


def validate_gold(campaign: DataFrame, score: DataFrame) -> DataFrame:
    """One violation count per named check; every check is reported, zero or not."""
    return campaign_checks(campaign).unionByName(score_checks(score))
