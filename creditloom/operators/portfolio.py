"""Loan book and investor analytics over cleaned feeds.

These reports work on distinct cleaned rows (load stamps ignored), so a
redelivered feed row never counts twice.  Amounts per investor are summed
with partial aggregation; the largest investor holds a tenth of all lines,
which map-side combining reduces to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.cleaning import is_charged_off, issue_month, normalized_status
from creditloom.operators.joins import left_join


# The load stamp and the surrogate keys, which are derived from other columns of the row.
DERIVED = ("ingestion_date", "loan_key", "investor_loan_key", "account_key", "payment_key",
           "loan_defaulter_key", "customer_key")


def distinct_rows(df: DataFrame, ignore: tuple[str, ...] = DERIVED) -> DataFrame:
    """Distinct rows over the feed columns.

    The load stamp is ignored, and the surrogate keys are left out of the
    shuffle: each is a function of columns already compared, so the result is
    the same while 64 hex characters per key stay off the wire and no hash
    is computed.
    """
    return df.select(*[c for c in df.columns if c not in ignore]).distinct()


def investor_visible_loans(investor_loans: DataFrame, loans: DataFrame) -> DataFrame:
    """Per investor, only the loans it funded, with its share.

    Row-level security as a join: an investor sees a loan only through one
    of its own investor lines.
    """
    return _funded_loans(investor_loans, loans).drop("member_id")


def _funded_loans(investor_loans: DataFrame, loans: DataFrame) -> DataFrame:
    lines = distinct_rows(investor_loans).where(F.col("investor_id").isNotNull()).select(
        "investor_id", "loan_id", F.col("loan_funded_amount").alias("investor_funded_amount"))
    loan_rows = distinct_rows(loans).select("loan_id", "funded_amount", "issue_date",
                                            "loan_status", "member_id")
    return lines.join(loan_rows, "loan_id").select(
        "investor_id", "loan_id", "investor_funded_amount", "funded_amount", "issue_date",
        "loan_status", "member_id")


def investor_exposure(investor_loans: DataFrame, loans: DataFrame) -> DataFrame:
    rows = investor_visible_loans(investor_loans, loans)
    amount = F.col("investor_funded_amount").cast("bigint")
    out = rows.groupBy("investor_id").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("funded_total"),
        F.coalesce(F.sum(F.when(is_charged_off(F.col("loan_status")), amount)), F.lit(0))
        .alias("charged_off_funded"),
    )
    return out.withColumn("charged_off_share",
                          F.try_divide(F.col("charged_off_funded").cast("double"),
                                       F.col("funded_total")))


def top_investors_by_funded(exposure: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest investors by amount funded.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of
    at most ``k`` rows per task; only those ``k`` rows are then numbered.
    """
    order = [F.col("funded_total").desc(), F.col("investor_id").asc()]
    top = exposure.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "investor_id", "funded_total", "loans")


def monthly_issuance_volume(loans: DataFrame) -> DataFrame:
    rows = distinct_rows(loans).where(F.col("issue_date").isNotNull())
    return rows.groupBy(issue_month(F.col("issue_date")).alias("month")).agg(
        F.count_distinct("loan_id").alias("loans"),
        F.sum(F.col("funded_amount").cast("bigint")).alias("funded_total"),
        F.avg("interest").alias("average_interest"),
    )


def _loans_with_accounts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    loan_rows = distinct_rows(loans).select(
        "loan_id", "account_id", "interest", "issue_date", "loan_status")
    account_rows = distinct_rows(accounts).select(
        "loan_id", "account_id", "grade", "sub_grade")
    return loan_rows.join(account_rows, ["loan_id", "account_id"])


def interest_by_sub_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    rows = _loans_with_accounts(loans, accounts)
    return rows.groupBy("sub_grade").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.avg("interest").alias("average_interest"),
        F.min("interest").alias("min_interest"),
        F.max("interest").alias("max_interest"),
    )


def vintage_charge_off_rate(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct loans, so repeated rows need no removal before the join."""
    rows = (loans.where(F.col("issue_date").isNotNull())
            .select("loan_id", "account_id", "issue_date", "loan_status")
            .join(accounts.select("loan_id", "account_id", "grade"), ["loan_id", "account_id"]))
    charged = F.when(is_charged_off(F.col("loan_status")), F.col("loan_id"))
    out = rows.groupBy(F.year("issue_date").alias("issue_year"), "grade").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count_distinct(charged).alias("charged_off"),
    )
    return out.withColumn("charge_off_rate", F.col("charged_off") / F.col("loans"))


def repeat_borrowers(loans: DataFrame, min_loans: int = 2) -> DataFrame:
    """Members with at least ``min_loans`` distinct loans, their amount and issue span."""
    rows = distinct_rows(loans).where(
        F.col("member_id").isNotNull() & F.col("loan_id").isNotNull())
    pairs = rows.groupBy("member_id", "loan_id", "funded_amount").agg(
        F.min("issue_date").alias("first_issue_date"),
        F.max("issue_date").alias("last_issue_date"))
    out = pairs.groupBy("member_id").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.sum(F.col("funded_amount").cast("bigint")).alias("total_funded"),
        F.min("first_issue_date").alias("first_issue_date"),
        F.max("last_issue_date").alias("last_issue_date"),
    )
    return out.where(F.col("loans") >= min_loans)


def purpose_mix_by_state(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct loans per borrower state and purpose; customers as renamed, not keyed."""
    loan_rows = loans.select("member_id", "loan_id", "purpose").distinct()
    people = customers.select("member_id", "state").distinct()
    return loan_rows.join(people, "member_id").groupBy("state", "purpose").agg(
        F.count_distinct("loan_id").alias("loans"))


def hardship_summary(defaulters: DataFrame) -> DataFrame:
    rows = defaulters.where(F.col("hardship_flag") == "Y")
    return rows.groupBy("hardship_type").agg(
        F.count(F.lit(1)).alias("hardship_rows"),
        F.count_distinct("member_id").alias("borrowers"),
        F.avg("hardship_amount").alias("average_amount"),
        F.avg("hardship_length").alias("average_length"),
    )


def installment_mismatch(loans: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Loans whose payment-feed installment differs from their own by more than ``tolerance``."""
    loan_rows = distinct_rows(loans).select(
        "loan_id", "member_id", F.col("installment").alias("loan_installment"))
    pay_rows = distinct_rows(payments).select(
        "loan_id", "member_id", F.col("installment").alias("payment_installment"))
    rows = loan_rows.join(pay_rows, ["loan_id", "member_id"])
    diff = F.col("payment_installment").cast("double") - F.col("loan_installment").cast("double")
    return rows.where(F.abs(diff) > tolerance).select(
        "loan_id", "loan_installment", "payment_installment", diff.alias("difference"))


def state_risk_summary(late: DataFrame, premium: DataFrame, scores: DataFrame) -> DataFrame:
    """One line per borrower state from three reports, combined without a join.

    The three inputs are already aggregated; stacking them and grouping once
    by state keeps NULL state as its own line and needs a single shuffle.
    """
    parts = (
        late.select("state", F.col("total_loans").alias("tl"),
                    F.col("total_late_loans").alias("tll"))
        .unionByName(premium.select("state", F.col("total_premium_customers").alias("tp"),
                                    F.col("total_customers").alias("tc")),
                     allowMissingColumns=True)
        .unionByName(scores.select("state", F.col("loan_score").cast("double").alias("s"),
                                   F.lit(1).alias("scored")),
                     allowMissingColumns=True)
    )
    present = F.count("tl") + F.count("scored")
    out = parts.groupBy("state").agg(
        F.sum("tl").alias("total_loans"), F.sum("tll").alias("total_late_loans"),
        F.sum("tp").alias("tp"), F.sum("tc").alias("tc"), F.avg("s").alias("average_score"),
        present.alias("present"),
    ).where(F.col("present") > 0)
    return out.select(
        "state", "total_loans", "total_late_loans",
        F.try_divide(F.col("total_late_loans").cast("double"), F.col("total_loans"))
        .alias("late_share"),
        F.try_divide(F.col("tp").cast("double"), F.col("tc")).alias("premium_share"),
        "average_score",
    )


def investor_concentration_by_state(investor_loans: DataFrame, loans: DataFrame,
                                    customers: DataFrame) -> DataFrame:
    """Share of each investor's funded amount per borrower state.

    A borrower known under two states counts in both; the investor's total
    counts each of its lines once, through the first state of the borrower.
    """
    by_member = Window.partitionBy("borrower").orderBy("state")
    states = (customers.where(F.col("member_id").isNotNull())
              .select(F.col("member_id").alias("borrower"), "state").distinct()
              .withColumn("first_state", F.row_number().over(by_member) == 1))
    rows = left_join(_funded_loans(investor_loans, loans), states, "member_id", "borrower",
                     "loan_id")
    amount = F.col("investor_funded_amount").cast("bigint")
    once = F.when(F.coalesce("first_state", F.lit(True)), amount)
    per_state = rows.groupBy("investor_id", "state").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("funded_amount"),
        F.coalesce(F.sum(once), F.lit(0)).alias("counted_once"))
    total = F.sum("counted_once").over(Window.partitionBy("investor_id"))
    return per_state.withColumn("funded_total", total).drop("counted_once").withColumn(
        "state_share", F.try_divide(F.col("funded_amount").cast("double"), F.col("funded_total")))


SETTLED_STATUSES = ("fully paid", "charged off", "default")


def investor_realised_return(investor_loans: DataFrame, loans: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """What settled loans have paid back to each investor against what it put in.

    An investor gets the part of a loan's payments that it funded.
    """
    received = payments.groupBy("loan_id").agg(
        F.max(F.col("total_payment_received").cast("double")).alias("received"))
    rows = (investor_visible_loans(investor_loans, loans)
            .where(normalized_status(F.col("loan_status")).isin(*SETTLED_STATUSES)
                   & F.col("investor_funded_amount").isNotNull() & (F.col("funded_amount") > 0))
            .join(received.where(F.col("received").isNotNull()), "loan_id"))
    part = F.col("received") * F.col("investor_funded_amount") / F.col("funded_amount")
    out = rows.groupBy("investor_id").agg(
        F.count_distinct("loan_id").alias("settled_loans"),
        F.sum(F.col("investor_funded_amount").cast("bigint")).alias("funded_total"),
        F.sum(part).alias("received_total"))
    return out.withColumn("return_ratio", F.try_divide("received_total", "funded_total"))


def expected_installments_by_month(loans: DataFrame, snapshot: dt.date) -> DataFrame:
    """Installments that running loans still owe per month after the snapshot's month.

    Loans are first summed up by the span of months in which they owe, so the
    months are spread out over a table whose size is set by the calendar.
    """
    status = normalized_status(F.col("loan_status"))
    issued = F.trunc("issue_date", "MM")
    running = (distinct_rows(loans)
               .where(~status.isin(*SETTLED_STATUSES) & F.col("loan_id").isNotNull()
                      & F.col("installment").isNotNull())
               .select("loan_id", F.col("installment").cast("double").alias("installment"),
                       F.greatest(F.add_months(issued, 1),
                                  F.lit(snapshot.replace(day=1)) + F.expr("INTERVAL 1 MONTH"))
                       .cast("date").alias("first"),
                       F.add_months(issued, F.col("term_months")).alias("last"))
               .where(F.col("first") <= F.col("last")))
    spans = running.groupBy("loan_id", "first", "last").agg(F.sum("installment").alias("amount"))
    amounts = spans.groupBy("first", "last").agg(F.sum("amount").alias("amount")).select(
        _months("first", "last").alias("months"), "amount", F.lit(0).alias("loans"))
    # A loan with several spans owes once in the months they share.
    per_loan = spans.groupBy("loan_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    months = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: _months(s["first"], s["last"]))))
    counts = per_loan.groupBy("spans").agg(F.count(F.lit(1)).alias("loans")).select(
        months.alias("months"), F.lit(0.0).alias("amount"), "loans")
    return (amounts.unionByName(counts)
            .select(F.explode("months").alias("month"), "amount", "loans")
            .groupBy(issue_month(F.col("month")).alias("month"))
            .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("expected_amount")))


def owed_by_running_loans(loans: DataFrame, snapshot: dt.date) -> DataFrame:
    """What each running loan still owes in the months after the snapshot's: loan_id, owed_amount.

    Adds up to the amounts of ``expected_installments_by_month``.
    """
    used_up = F.lit(12 * snapshot.year + snapshot.month) - (
        12 * F.year("issue_date") + F.month("issue_date"))
    left = F.greatest(F.col("term_months") - F.greatest(used_up, F.lit(0)), F.lit(0))
    rows = distinct_rows(loans).where(
        ~normalized_status(F.col("loan_status")).isin(*SETTLED_STATUSES)
        & F.col("loan_id").isNotNull() & F.col("installment").isNotNull()
        & F.col("issue_date").isNotNull() & F.col("term_months").isNotNull())
    return rows.groupBy("loan_id").agg(
        F.sum(F.col("installment").cast("double") * left).alias("owed_amount"))


def _months(first: Column | str, last: Column | str) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
