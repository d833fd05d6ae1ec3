"""Borrower and premium campaign reports over the star schema.

Every report is one join of the fact with two or three dimensions followed by
one ``groupBy().agg`` holding all its measures, so Spark aggregates partially
on the map side and shuffles one row per group and partition.  Counts are of
joined rows, not of distinct people: a loan with two investors counts twice,
and so do its income and debt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.star import Star, month_of, recent_years, star_rows

# Campaign measures over joined star rows, each a function returning an aggregate.
MEASURES: dict[str, Callable[[], Column]] = {
    "average_age": lambda: F.round(F.avg("age"), 2),
    "premium": lambda: F.count_if(F.col("premium_status") == "TRUE"),
    "rows": lambda: F.count(F.lit(1)),
    "late": lambda: F.count_if(F.col("delinquency_2yrs") > 0),
    "owners": lambda: F.count_if(F.col("home_ownership") == "OWN"),
    "delinquency": lambda: F.round(F.sum("delinquency_2yrs") / 24, 2),
    "derogatory": lambda: F.count_if(
        (F.col("public_records") > 0) | (F.col("public_record_bankruptcies") > 0)),
    "fees": lambda: F.sum("total_received_late_fee"),
    "income": lambda: F.round(F.sum(F.col("annual_income") / 12), 2),
    "debt": lambda: F.round(F.sum(F.col("installment").cast("double")), 2),
}


def _measure(name: str, alias: str) -> Column:
    return MEASURES[name]().alias(alias)


def by_month(report: DataFrame, col: str = "month") -> DataFrame:
    """Ascending on the month string; ties in any order."""
    return report.orderBy(F.col(col).asc_nulls_first())


@dataclass(frozen=True)
class CampaignTotals:
    """The two joins behind most campaign reports, added up once for all who read them.

    ``history`` has the dated rows of borrowers with their credit history per
    state, age bracket and month.  Its sums are counts and whole numbers, so
    those of wider groups follow from them exactly.  ``accounts`` has the
    finished measures of borrowers with their accounts per state and month.
    """

    history: DataFrame
    accounts: DataFrame


#: Sums over borrowers with their credit history, all of them whole numbers.
HISTORY_SUMS: dict[str, Callable[[], Column]] = {
    "delinquency": lambda: F.sum("delinquency_2yrs"),
    **{name: MEASURES[name] for name in ("premium", "rows", "late", "derogatory", "fees")},
}


def campaign_totals(star: Star) -> CampaignTotals:
    """Totals for several reports; keep both tables, or each report joins its rows again."""
    return CampaignTotals(_history_totals(star, "state", "age_bracket"), _account_totals(star))


def _history_totals(star: Star, *grain: str) -> DataFrame:
    rows = star_rows(star, defaulter=True, dated=True)
    return rows.groupBy(*grain, month_of().alias("month")).agg(
        *[total().alias(name) for name, total in HISTORY_SUMS.items()])


def _account_totals(star: Star) -> DataFrame:
    rows = star_rows(star, account=True)
    return rows.groupBy("state", month_of().alias("month")).agg(
        *[_measure(name, name) for name in ("income", "debt", "owners", "rows")])


def _history_report(star: Star, totals: CampaignTotals | None, *grain: str,
                    **measures: str) -> DataFrame:
    """Totals per group and month, each under the name given for it."""
    history = totals.history if totals else _history_totals(star, *grain)
    return history.groupBy(*grain, "month").agg(
        *[F.sum(name).alias(alias) for name, alias in measures.items()])


def late_loans(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    out = _history_report(star, totals, "state", late="total_late_loans", rows="total_loans")
    return by_month(out.select("state", "total_late_loans", "total_loans", "month"))


def debt_and_income(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    accounts = totals.accounts if totals else _account_totals(star)
    return accounts.select("state", F.col("month").alias("year_month"),
                           F.col("income").alias("total_income"), F.col("debt").alias("total_debt"))


def employment_distribution(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers joined to accounts on member, without the fact."""
    accounts = accounts.where(F.col("employment_length").isNotNull()).select(
        "member_id", "employment_length")
    rows = customers.select("member_id", "state").join(accounts, "member_id")
    out = rows.groupBy("employment_length", "state").agg(
        F.count("member_id").alias("total_customers"))
    return out.select("total_customers", "state", "employment_length")


def home_owners(star: Star, totals: CampaignTotals | None = None,
                with_month: bool = False) -> DataFrame:
    """Grouped by state and month; the month is shown only when asked for."""
    accounts = totals.accounts if totals else _account_totals(star)
    return accounts.select("state", F.col("owners").alias("total_home_owners"),
                           F.col("rows").alias("total_customers"), *["month"] * with_month)


def delinquency_rate(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    out = _history_report(star, totals, "state", delinquency="incidences")
    return by_month(out.select(
        "state", F.round(F.col("incidences") / 24, 2).alias("total_delinquency"), "month"))


def derogatory_borrowers(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    out = _history_report(star, totals, "state", derogatory="total_derogatory_borrowers")
    return by_month(out.select("state", "total_derogatory_borrowers", "month"))


def late_fees(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    out = _history_report(star, totals, "state", fees="total_received_late_fee")
    return out.select("state", "total_received_late_fee", "month").orderBy(
        F.col("total_received_late_fee").desc_nulls_last())


CAMPAIGN_GRAIN = ("state", "employment_length", "age_bracket", "year_month")
CAMPAIGN_MEASURES = (
    ("average_age", "average_age"),
    ("premium", "total_premium_borrowers"),
    ("rows", "total_borrowers"),
    ("late", "total_late_borrowers"),
    ("owners", "total_home_owners"),
    ("delinquency", "total_delinquency"),
    ("derogatory", "total_derogatory_borrowers"),
    ("fees", "total_received_late_fee"),
    ("income", "total_income"),
    ("debt", "total_debt"),
)


def borrower_campaign(star: Star) -> DataFrame:
    """The borrower campaign gold table: ten measures in one aggregation."""
    rows = star_rows(star, defaulter=True, account=True, dated=True)
    out = rows.groupBy("state", "employment_length", "age_bracket",
                       month_of().alias("year_month")).agg(
        *[_measure(name, alias) for name, alias in CAMPAIGN_MEASURES])
    return by_month(out, "year_month")


def borrower_campaign_lineage(star: Star) -> DataFrame:
    """The feed ids behind each row of the borrower campaign gold table.

    Joined as that table is, so the joined rows of one gold row add up to its
    ``total_borrowers``.
    """
    rows = (
        star.fact.where(F.col("issue_date").isNotNull())
        .select("loan_defaulter_key", "customer_key", "account_key", "issue_date")
        .join(star.loan_defaulter.select("loan_defaulter_key", "defaulter_id"),
              "loan_defaulter_key")
        .join(star.customer.select("customer_key", "customer_id", "state", "age_bracket"),
              "customer_key")
        .join(star.account.select("account_key", "loan_id", "account_id", "employment_length"),
              "account_key")
    )
    return rows.groupBy("state", "employment_length", "age_bracket",
                        month_of().alias("year_month"),
                        "loan_id", "account_id", "customer_id", "defaulter_id").agg(
        F.count(F.lit(1)).alias("joined_rows"))


def campaign_borrowers(star: Star) -> DataFrame:
    """Distinct borrowers behind the campaign figures, per state and nationwide, month, year and all time.

    Each borrower's rows meet in one task once, as one row per state and month
    with the conditions it ever met there.  The wider groups are made of those
    rows, so neither years nor the whole country count people again.
    """
    conditions = {
        "premium_borrowers": F.col("premium_status") == "TRUE",
        "late_borrowers": F.col("delinquency_2yrs") > 0,
        "home_owners": F.col("home_ownership") == "OWN",
        "derogatory_borrowers": ((F.col("public_records") > 0)
                                 | (F.col("public_record_bankruptcies") > 0)),
    }
    month = F.col("month")
    groups = F.array(*(
        F.struct(F.lit(all_states).alias("all_states"),
                 (F.lit(None).cast("string") if all_states else F.col("state")).alias("state"),
                 F.lit(kind).alias("period_type"), period.alias("period"))
        for all_states in (False, True)
        for kind, period in (("month", month), ("year", F.substring(month, 1, 4)),
                             ("all", F.lit(None).cast("string")))))
    met = [F.coalesce(F.bool_or(c), F.lit(False)).alias(name) for name, c in conditions.items()]
    per_month = (star_rows(star, defaulter=True, account=True, dated=True)
                 .groupBy("member_id", "state", month_of().alias("month")).agg(*met))
    per_group = (per_month.repartition("member_id")
                 .select("member_id", *conditions, F.inline(groups))
                 .groupBy("member_id", "all_states", "state", "period_type", "period")
                 .agg(*[F.bool_or(name).alias(name) for name in conditions]))
    return per_group.groupBy("all_states", "state", "period_type", "period").agg(
        F.count(F.lit(1)).alias("borrowers"),
        *[F.count_if(F.col(name)).alias(name) for name in conditions])


def premium_by_month(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    """The defaulter join stays although unused: it drops and repeats rows."""
    return by_month(_history_report(star, totals, "state", premium="total_premium_customers",
                                    rows="total_customers"))


def premium_campaign(star: Star, totals: CampaignTotals | None = None) -> DataFrame:
    """Premium campaign gold table: as ``premium_by_month`` with age bracket."""
    return by_month(_history_report(star, totals, "state", "age_bracket",
                                    premium="total_premium_customers", rows="total_customers"))


def premium_customers(customers: DataFrame) -> DataFrame:
    """Customer rows whose premium status is exactly ``TRUE``."""
    return customers.where(F.col("premium_status") == "TRUE")


def premium_average_age(customers: DataFrame) -> DataFrame:
    return premium_customers(customers).groupBy("state").agg(
        _measure("average_age", "average_age"))


def hardship_borrowers(defaulters: DataFrame) -> DataFrame:
    """Credit-history rows of borrowers on a hardship plan (length above 0)."""
    return defaulters.where(F.col("hardship_length") > 0)


# --- Reports over the two latest years -------------------------------------------------


def recent(star: Star, years: int = 2) -> Star:
    return star.with_fact(recent_years(star.fact, years))


def _top_k(df: DataFrame, partition: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per partition value, numbered from 1.

    Spark plans this as a window group limit, so each task keeps only its
    top ``k`` per month before the shuffle.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_states_on_time(star: Star, k: int = 10, years: int = 2) -> DataFrame:
    report = late_loans(recent(star, years)).withColumn(
        "on_time_ratio", 1 - F.col("total_late_loans") / F.col("total_loans"))
    top = _top_k(report, "month",
                 [F.col("on_time_ratio").desc_nulls_last(), F.col("state").asc_nulls_last()], k)
    return top.select("month", "rank", "state", "on_time_ratio", "total_late_loans",
                      "total_loans")


def top_states_debt_to_income(star: Star, k: int = 10, years: int = 2) -> DataFrame:
    report = debt_and_income(recent(star, years)).withColumn(
        "debt_to_income", F.try_divide(F.col("total_debt"), F.col("total_income")))
    top = _top_k(report, "year_month",
                 [F.col("debt_to_income").asc_nulls_last(), F.col("state").asc_nulls_last()], k)
    return top.select("year_month", "rank", "state", "debt_to_income", "total_income",
                      "total_debt")


def customers_by_employment_length(star: Star, years: int = 2) -> DataFrame:
    rows = star_rows(recent(star, years), account=True)
    return rows.where(F.col("employment_length").isNotNull()).groupBy("employment_length").agg(
        F.count_distinct("member_id").alias("total_customers"))


def low_delinquency_customers(star: Star, at_most: int = 2, years: int = 2) -> DataFrame:
    rows = star_rows(recent(star, years), defaulter=True)
    low = F.when(F.col("delinquency_2yrs") <= at_most, F.col("member_id"))
    return rows.groupBy("state", month_of().alias("month")).agg(
        F.count_distinct(low).alias("low_delinquency_customers"),
        F.count_distinct("member_id").alias("total_customers"))


def derogatory_percentage(star: Star, years: int = 2) -> DataFrame:
    rows = star_rows(recent(star, years), defaulter=True)
    out = rows.groupBy("state", month_of().alias("month")).agg(
        _measure("derogatory", "derogatory_rows"), _measure("rows", "total_rows"))
    return out.withColumn("derogatory_percentage",
                          100 * F.col("derogatory_rows") / F.col("total_rows"))


def _members_with_recent_loans(star: Star, years: int) -> DataFrame:
    keys = recent_years(star.fact, years).select("customer_key")
    return star.customer.join(keys, "customer_key", "left_semi")


def _premium_member_counts() -> list[Column]:
    premium = F.when(F.col("premium_status") == "TRUE", F.col("member_id"))
    return [F.count_distinct(premium).alias("premium_members"),
            F.count_distinct("member_id").alias("total_members")]


def premium_ratio(star: Star, years: int = 2) -> DataFrame:
    """One row: distinct premium members over distinct members with recent loans."""
    out = _members_with_recent_loans(star, years).agg(*_premium_member_counts())
    return out.withColumn("premium_ratio",
                          F.try_divide(F.col("premium_members").cast("double"),
                                       F.col("total_members")))


def premium_percentage_by_region(star: Star, years: int = 2) -> DataFrame:
    out = _members_with_recent_loans(star, years).groupBy("country", "state").agg(
        *_premium_member_counts())
    return out.withColumn("premium_percentage",
                          F.try_divide(100 * F.col("premium_members").cast("double"),
                                       F.col("total_members")))
