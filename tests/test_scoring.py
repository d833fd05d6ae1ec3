"""Scorecard rules at their band edges, worked scores, and stages against DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditloom.functions import scorecard as sc
from creditloom.operators import scoring_sql as sql
from creditloom.plans import jobs
from tests.oracle import assert_same


def _apply(spark, rule, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(rule).collect()]


def test_last_payment_bands(spark):
    rows = [(0.0,), (49.75,), (50.0,), (99.75,), (100.0,), (100.25,), (150.0,), (150.25,),
            (None,)]
    got = _apply(spark, sc.last_payment_pts(F.col("p"), F.lit(100.0).cast("float")), rows,
                 "p float")
    assert got == [100, 100, 250, 250, 500, 650, 650, 800, 0]


def test_total_payment_bands(spark):
    rows = [(500.0, 1000), (499.0, 1000), (0.0, 1000), (None, 1000), (0.0, 0), (10.0, None),
            (-1.0, 1000)]
    got = _apply(spark, sc.total_payment_pts(F.col("t"), F.col("f")), rows, "t float, f int")
    assert got == [100, 500, 0, 0, 100, None, None]
    documented = _apply(spark, sc.total_payment_pts(F.col("t"), F.col("f"), 650), rows[:1],
                        "t float, f int")
    assert documented == [650]


def test_count_bands(spark):
    rows = [(0,), (1,), (2,), (3,), (5,), (6,), (None,), (-1,)]
    got = _apply(spark, sc.count_band_pts(F.col("x")), rows, "x int")
    assert got == [800, 250, 250, 100, 100, 0, 0, None]


def test_hardship_status_home(spark):
    assert _apply(spark, sc.hardship_pts(F.col("h")), [("N",), ("Y",), (None,), ("n",)],
                  "h string") == [650, 250, 250, None]
    statuses = [("Fully Paid",), ("Status:FULLY PAID",), ("Current",), ("In Grace Period",),
                ("Late (31-120 days)",), ("Charged Off",), ("Default",), (None,)]
    assert _apply(spark, sc.loan_status_pts(F.col("s")), statuses, "s string") == [
        800, 800, 500, 250, 100, 0, None, None]
    homes = [("OWN",), ("own",), ("UNKNOWN",), ("RENT",), ("MORTGAGE",), ("ANY",), (None,),
             ("OTHER",), ("NONE",)]
    assert _apply(spark, sc.home_pts(F.col("h")), homes, "h string") == [
        800, 800, 800, 500, 250, 100, 100, None, None]


def test_credit_limit_bands(spark):
    rows = [(100, 1000), (101, 1000), (200, 1000), (300, 1000), (500, 1000), (700, 1000),
            (701, 1000), (1, 0), (100, None)]
    got = _apply(spark, sc.credit_limit_pts(F.col("f"), F.col("l")), rows, "f int, l int")
    assert got == [800, 650, 650, 500, 250, 100, 0, 0, None]


def test_grade_points(spark):
    rows = [("A", "A1"), ("B", "B3"), ("E", "E5"), ("F", "G2"), ("A", "B1"), ("A", "A6"),
            ("a", "a1"), (None, "A1")]
    got = _apply(spark, sc.grade_pts(F.col("g"), F.col("s")), rows, "g string, s string")
    assert got == [Decimal("800.00"), Decimal("390.00"), Decimal("20.00"), Decimal("0.00"),
                   None, None, None, None]


@pytest.mark.parametrize("points,score,grade", [
    ((800, 500, 800, 800, 800, 800, 650, 800, 800, 800, 800), "3112.5", "A"),
    ((500, 100, 800, 800, 800, 250, 650, 500, 500, 650, 390), "2319", "A"),
    ((250, 500, 100, 100, 100, 0, 250, 100, 250, 100, 100), "590", "B"),
    ((100, 100, 100, 0, 0, 0, 250, 0, 250, 0, 20), "292", "C"),
    ((0, 0, 0, 0, 0, 0, 250, 0, 100, 0, 0), "147.5", "D"),
])
def test_worked_scores(spark, points, score, grade):
    names = (*sc.PAYMENT_POINTS, *sc.HISTORY_POINTS, *sc.HEALTH_POINTS)
    schema = ", ".join(f"{n} int" for n in names[:-1]) + ", grade_pts decimal(12,2)"
    row = tuple(points[:-1]) + (Decimal(points[-1]),)
    df = spark.createDataFrame([row], schema)
    s = sc.weighted_score()
    got = df.select(s.alias("s"), sc.final_grade(s).alias("g")).first()
    assert got.s == Decimal(score)
    assert got.g == grade


def test_final_grade_edges(spark):
    rows = [(Decimal("650.01"),), (Decimal("650"),), (Decimal("500"),), (Decimal("250"),),
            (Decimal("100"),), (Decimal("0"),), (None,)]
    got = _apply(spark, sc.final_grade(F.col("s")), rows, "s decimal(20,4)")
    assert got == ["A", "B", "C", "D", "E", "F", None]


STAGES = [
    (jobs.payment_points, sql.PAYMENT_POINTS_SQL),
    (jobs.default_history_points, sql.DEFAULT_HISTORY_POINTS_SQL),
    (jobs.financial_health_points, sql.FINANCIAL_HEALTH_POINTS_SQL),
    (jobs.loan_score_by_loan, sql.LOAN_SCORE_BY_LOAN_SQL),
    (jobs.customer_total_score, sql.CUSTOMER_TOTAL_SCORE_SQL),
    (jobs.grade_distribution_by_state, sql.GRADE_DISTRIBUTION_BY_STATE_SQL),
    (jobs.score_vs_platform_grade, sql.SCORE_VS_PLATFORM_GRADE_SQL),
    (jobs.grade_migration_by_vintage, sql.GRADE_MIGRATION_BY_VINTAGE_SQL),
    (jobs.premium_conversion_targets, sql.PREMIUM_CONVERSION_TARGETS_SQL),
]


@pytest.mark.parametrize("job,oracle", STAGES, ids=[s[0].__name__ for s in STAGES])
def test_stage_matches_sql(spark, sf01, job, oracle):
    assert assert_same(job(spark, sf01), oracle, sf01, tol=1e-6) > 0


def test_loan_score_gold_matches_sql(spark, sf01):
    assert assert_same(jobs.loan_score_gold(spark, sf01), sql.LOAN_SCORE_GOLD_SQL, sf01) > 0


def test_loan_score_on_odd_rows(spark, odd):
    assert assert_same(jobs.loan_score_gold(spark, odd), sql.LOAN_SCORE_GOLD_SQL, odd) > 0
    assert assert_same(jobs.loan_score_by_loan(spark, odd), sql.LOAN_SCORE_BY_LOAN_SQL, odd) > 0


def test_scores_in_range(spark, sf01):
    out = jobs.loan_score_by_loan(spark, sf01).agg(
        F.min("loan_score").alias("lo"), F.max("loan_score").alias("hi")).first()
    assert Decimal("147.5") <= out.lo <= out.hi <= Decimal("3112.5")


EXTRA = [
    (jobs.loan_score_documented_rules, sql.LOAN_SCORE_DOCUMENTED_RULES_SQL),
    (jobs.validate_gold, sql.VALIDATE_GOLD_SQL),
    (jobs.state_risk_summary, sql.STATE_RISK_SUMMARY_SQL),
    (jobs.scorecard_rule_power, sql.SCORECARD_RULE_POWER_SQL),
    (jobs.charge_off_rate_by_score_grade, sql.CHARGE_OFF_RATE_BY_SCORE_GRADE_SQL),
]


@pytest.mark.parametrize("job,oracle", EXTRA, ids=[s[0].__name__ for s in EXTRA])
def test_composed_queries_match_sql(spark, sf01, job, oracle):
    assert assert_same(job(spark, sf01), oracle, sf01, tol=1e-9) > 0


def test_documented_scores_reach_higher_ceiling(spark, sf01):
    out = jobs.loan_score_documented_rules(spark, sf01).agg(F.max("loan_score").alias("hi")).first()
    assert out.hi <= Decimal("3142.5")
