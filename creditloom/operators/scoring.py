"""The borrower scorecard over the star schema.

Two linkages are offered.  ``member`` links the three scoring stages by
member id, as the coded scorecard rules do: a member with n loans gets about
n cubed rows, because one loan's history is scored with every payment and
every account of the same member.  ``loan`` scores each loan against its own
payment, history and account rows, so output grows linearly with the loans;
it is the one to use for repeat borrowers and for per-borrower totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import scorecard as sc
from creditloom.functions.cleaning import is_charged_off, join_key, normalized_status
from creditloom.operators.joins import left_join
from creditloom.operators.star import (
    FACT_COLUMNS,
    Star,
    join_keys,
    latest_issue_year,
    packed_keys,
    unpacked_keys,
)

PERSON = ("member_id", "first_name", "last_name", "state", "country")


@dataclass(frozen=True)
class RuleSet:
    """The rules that differ between the coded and the documented scorecard."""

    half_paid_pts: int = sc.VERY_BAD
    weights: sc.Weights = sc.Weights()


CODED = RuleSet()
DOCUMENTED = RuleSet(half_paid_pts=sc.VERY_GOOD)


def _payment_cols(rules: RuleSet):
    return [
        sc.last_payment_pts(F.col("last_payment_amount"), F.col("installment"))
        .alias("last_payment_pts"),
        sc.total_payment_pts(F.col("total_payment_received"), F.col("funded_amount_investor"),
                             rules.half_paid_pts).alias("total_payment_pts"),
    ]


def _history_cols():
    return [
        sc.count_band_pts(F.col("delinquency_2yrs")).alias("delinquency_pts"),
        sc.count_band_pts(F.col("public_records")).alias("public_records_pts"),
        sc.count_band_pts(F.col("public_record_bankruptcies")).alias("public_bankruptcies_pts"),
        sc.count_band_pts(F.col("inquiry_last_6months")).alias("inquiries_6months_pts"),
        sc.hardship_pts(F.col("hardship_flag")).alias("hardship_pts"),
    ]


def _health_cols():
    return [
        sc.loan_status_pts(F.col("loan_status")).alias("loan_status_pts"),
        sc.home_pts(F.col("home_ownership")).alias("home_pts"),
        sc.credit_limit_pts(F.col("funded_amount"), F.col("total_high_credit_limit"))
        .alias("credit_limit_pts"),
        sc.grade_pts(F.col("grade"), F.col("sub_grade")).alias("grade_pts"),
    ]


def _score_cols(rules: RuleSet):
    score = sc.weighted_score(rules.weights)
    return [score.alias("loan_score"),
            sc.final_grade(score, rules.weights).alias("loan_final_grade")]


_PAYMENT_INPUTS = ("payment_key", "last_payment_amount", "total_payment_received",
                   "funded_amount_investor")
_HISTORY_INPUTS = ("delinquency_2yrs", "public_records", "public_record_bankruptcies",
                   "inquiry_last_6months", "hardship_flag")
_ACCOUNT_INPUTS = ("home_ownership", "total_high_credit_limit", "grade", "sub_grade")


# --- Member linkage -------------------------------------------------------------------


def payment_points(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """Fact rows with their borrower and payment: last-payment and total-paid points.

    Payments come first: their points are all that the join with the borrowers has to move.
    """
    rows = (
        join_keys(star.fact.select("customer_key", "payment_key", "installment"))
        .join(join_keys(star.payment.select(*_PAYMENT_INPUTS)), "payment_key")
        .select("customer_key", *_payment_cols(rules))
        .join(join_keys(star.customer.select("customer_key", *PERSON)), "customer_key")
    )
    return rows.select(*PERSON, *sc.PAYMENT_POINTS)


def default_history_points(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """Every defaulter row, linked to the payment points of its member.

    A defaulter row whose member has no payment points is kept once with
    NULL person and payment columns.
    """
    rows = _with_payment_points(_history(star), star, rules)
    return unpacked_keys(rows).select(*_HISTORY_OUTPUT)


def _history(star: Star) -> DataFrame:
    return packed_keys(star.loan_defaulter.select(
        "loan_defaulter_key", join_key(F.col("loan_defaulter_key")).alias("h_key"),
        F.col("member_id").alias("h_member_id"), F.col("loan_id").alias("history_loan_id"),
        *_history_cols()))


def _with_payment_points(history: DataFrame, star: Star, rules: RuleSet) -> DataFrame:
    return left_join(history, payment_points(star, rules), "h_member_id", "member_id",
                     "history_loan_id")


_HISTORY_OUTPUT = (*PERSON, *sc.PAYMENT_POINTS, "loan_defaulter_key", *sc.HISTORY_POINTS)


def financial_health_points(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """History rows linked to the fact by defaulter key and to accounts by member.

    The fact comes first.  Payment points and accounts, which multiply the rows
    of a member, are then joined where its history already is, so that
    multiplied rows are never shuffled.
    """
    fact = star.fact.select(join_key(F.col("loan_defaulter_key")).alias("f_key"), "loan_status",
                            "funded_amount")
    accounts = star.account.select(F.col("member_id").alias("a_member_id"), *_ACCOUNT_INPUTS)
    rows = left_join(_history(star), fact, "h_key", "f_key", "history_loan_id")
    rows = _with_payment_points(rows, star, rules)
    rows = left_join(rows, accounts, "h_member_id", "a_member_id", "history_loan_id",
                     only=F.col("member_id").isNotNull())
    return unpacked_keys(rows).select(*_HISTORY_OUTPUT, *_health_cols())


def loan_score(star: Star, rules: RuleSet = CODED, linkage: str = "member") -> DataFrame:
    """The loan score gold table: person columns, score and final grade.

    ``linkage="member"`` (the default) links the scoring stages by member and
    multiplies rows for repeat borrowers; ``linkage="loan"`` scores each loan
    against its own rows.
    """
    if linkage == "loan":
        return loan_score_by_loan(star, rules, keys=False).select(
            *PERSON, "loan_score", "loan_final_grade")
    if linkage != "member":
        raise ValueError(f"unknown linkage {linkage!r}; use 'member' or 'loan'")
    return financial_health_points(star, rules).select(*PERSON, *_score_cols(rules))


# --- Loan linkage ---------------------------------------------------------------------

BY_LOAN_KEYS = ("payment_key", "loan_defaulter_key", "account_key", "customer_key")
# Columns of a loan that its score and the reports on it need, and those that only tell loans apart.
_SCORED = ("funded_amount", "installment", "issue_date", "loan_status")
_UNSCORED = tuple(c for c in FACT_COLUMNS if c not in (*BY_LOAN_KEYS, *_SCORED, "investor_loan_key"))


def _scored_loans(star: Star, rules: RuleSet = CODED, keys: bool = False) -> DataFrame:
    """Distinct loans of the fact with their points and score.

    Loans are told apart by their keys, what the score needs of them, and a
    hash of the rest, so that the rest isn't moved.  Points take the place of
    their inputs as soon as those are there: the joins that follow move less.
    """
    packed = packed_keys if keys else join_keys
    rest = [part for c in _UNSCORED for part in (F.col(c), F.col(c).isNull())]
    loans = packed(star.fact.select(*BY_LOAN_KEYS, *_SCORED, F.xxhash64(*rest).alias("rest"))).distinct()
    payments = packed(star.payment.select(*_PAYMENT_INPUTS))
    history = packed(star.loan_defaulter.select("loan_defaulter_key", *_history_cols()))
    rows = (
        loans.join(payments, "payment_key")
        .select(*BY_LOAN_KEYS, *_SCORED, *_payment_cols(rules))
        .join(history, "loan_defaulter_key")
        .join(packed(star.account.select("account_key", "loan_id", *_ACCOUNT_INPUTS)),
              "account_key")
        .select(*BY_LOAN_KEYS, "loan_id", "issue_date", "grade", "loan_status",
                *sc.PAYMENT_POINTS, *sc.HISTORY_POINTS, *_health_cols())
        .join(packed(star.customer.select("customer_key", *PERSON)), "customer_key")
    )
    rows = unpacked_keys(rows) if keys else rows.drop(*BY_LOAN_KEYS)
    return rows.select(*PERSON, *(BY_LOAN_KEYS if keys else ()), "loan_id", "issue_date", "grade",
                       "loan_status", *sc.PAYMENT_POINTS, *sc.HISTORY_POINTS, *sc.HEALTH_POINTS,
                       *_score_cols(rules))


BY_LOAN_COLUMNS = (*PERSON, *BY_LOAN_KEYS, "issue_date", *sc.PAYMENT_POINTS, *sc.HISTORY_POINTS,
                   *sc.HEALTH_POINTS, "loan_score", "loan_final_grade")


def loan_score_by_loan(star: Star, rules: RuleSet = CODED, keys: bool = True) -> DataFrame:
    """One scored row per distinct loan of the fact and its own dimension rows.

    Without ``keys`` the rows lack their surrogate keys, which are most of what a shuffle moves.
    """
    return _scored_loans(star, rules, keys).select(
        *(c for c in BY_LOAN_COLUMNS if keys or c not in BY_LOAN_KEYS))


def customer_total_score(star: Star, years: int = 2, rules: RuleSet = CODED) -> DataFrame:
    """Sum of loan scores per borrower over loans of the latest ``years`` issue years."""
    latest = latest_issue_year(star.fact)
    rows = loan_score_by_loan(star, rules, keys=False).where(
        (F.year("issue_date") > latest - F.lit(years)) & F.col("member_id").isNotNull())
    return rows.groupBy("member_id").agg(
        F.sum("loan_score").cast("decimal(30,4)").alias("total_loan_score"),
        F.count("loan_score").alias("loans_scored"),
        F.count(F.lit(1)).alias("scored_rows"),
    )


def grade_distribution_by_state(star: Star, rules: RuleSet = CODED) -> DataFrame:
    return loan_score_by_loan(star, rules, keys=False).groupBy("state", "loan_final_grade").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(F.col("loan_score").cast("double")).alias("average_score"),
    )


def charge_off_rate_by_score_grade(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """Back-test of the scorecard: observed charge-off share per final grade.

    Only settled loans count: charged off or defaulted against fully paid;
    loans still running have no outcome yet.  A loan whose feed rows repeat
    counts once per grade.
    """
    charged_off = is_charged_off(F.col("loan_status"))
    rows = _scored_loans(star, rules).where(
        charged_off | (normalized_status(F.col("loan_status")) == "fully paid"))
    out = rows.groupBy("loan_final_grade").agg(
        F.count_distinct("loan_id").alias("settled_loans"),
        F.count_distinct(F.when(charged_off, F.col("loan_id"))).alias("charged_off_loans"))
    return out.withColumn("charge_off_rate",
                          F.col("charged_off_loans") / F.col("settled_loans"))


def rule_power(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """How well each rule, and the whole score, tells repaid from charged-off loans.

    ``separation`` is the share of pairs of a repaid and a charged-off loan in
    which the repaid one has more points, ties counting half: 0.5 says
    nothing, less ranks the wrong way.  Pairs are never formed.  Loans are
    counted per rule and value, and since points come in few values, running
    totals over those counts are all it takes.
    """
    names = [*sc.PAYMENT_POINTS, *sc.HISTORY_POINTS, *sc.HEALTH_POINTS, "loan_score"]
    bad = is_charged_off(F.col("loan_status"))
    settled = _scored_loans(star, rules).where(
        bad | (normalized_status(F.col("loan_status")) == "fully paid"))
    values = F.array(*(F.struct(F.lit(name).alias("rule_name"),
                                F.col(name).cast("decimal(20,4)").alias("value"))
                       for name in names))
    counts = (settled.select("loan_id", bad.alias("bad"), F.inline(values))
              .where(F.col("value").isNotNull()).distinct()
              .groupBy("rule_name", "value")
              .agg(F.count_if(~F.col("bad")).alias("good"), F.count_if(F.col("bad")).alias("bad")))
    lower = Window.partitionBy("rule_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("bad").over(lower), F.lit(0))
    won = F.col("good") * (below + F.col("bad") / 2)
    found = counts.withColumn("won", won).groupBy("rule_name").agg(
        F.sum("good").alias("good_count"), F.sum("bad").alias("bad_count"), F.sum("won").alias("won"))
    every = star.fact.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("rule_name"))
    pairs = F.col("good_count").cast("double") * F.col("bad_count")
    return every.join(found, "rule_name", "left").select(
        "rule_name", F.coalesce("good_count", F.lit(0)).alias("good_count"),
        F.coalesce("bad_count", F.lit(0)).alias("bad_count"),
        F.try_divide("won", pairs).alias("separation"))


def score_vs_platform_grade(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """Platform grade of the account row against the scorecard's final grade."""
    return _scored_loans(star, rules).groupBy("grade", "loan_final_grade").agg(
        F.count(F.lit(1)).alias("scored_rows"))


def grade_migration_by_vintage(star: Star, rules: RuleSet = CODED) -> DataFrame:
    """Loans per issue year, platform grade and scorecard grade, with observed charge-offs.

    A loan counts once per group however often its feed rows repeat.
    """
    rows = _scored_loans(star, rules).where(F.col("issue_date").isNotNull())
    charged_off = F.when(is_charged_off(F.col("loan_status")), F.col("loan_id"))
    out = rows.groupBy(F.year("issue_date").alias("issue_year"), "grade", "loan_final_grade").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count_distinct(charged_off).alias("charged_off"))
    return out.withColumn("charge_off_rate", F.col("charged_off") / F.col("loans"))


def premium_conversion_targets(star: Star, years: int = 2, rules: RuleSet = CODED) -> DataFrame:
    """Borrowers with recent loans and no premium account, with their mean loan score.

    One row per member and distinct set of personal details.  A member is
    left out when any of its customer rows is premium.
    """
    premium = star.customer.where(F.col("premium_status") == "TRUE").select("member_id")
    people = star.customer.select("member_id", "first_name", "last_name", "age_bracket", "state",
                                  "country").distinct()
    scores = customer_total_score(star, years, rules).select(
        "member_id", F.try_divide(F.col("total_loan_score").cast("double"),
                                  F.col("loans_scored")).alias("average_loan_score"))
    return people.join(scores, "member_id").join(premium, "member_id", "left_anti")
