"""Feed profiling, validation and reconciliation against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditloom.operators import quality
from creditloom.operators import quality_sql as sql
from creditloom.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.column_completeness, sql.COLUMN_COMPLETENESS_SQL),
    (jobs.duplicate_rows_by_feed, sql.DUPLICATE_ROWS_BY_FEED_SQL),
    (jobs.feed_validation_report, sql.FEED_VALIDATION_REPORT_SQL),
    (jobs.quarantine_bad_loans, sql.QUARANTINE_BAD_LOANS_SQL),
    (jobs.fact_reconciliation, sql.FACT_RECONCILIATION_SQL),
    (jobs.surrogate_key_collisions, sql.SURROGATE_KEY_COLLISIONS_SQL),
    (jobs.funding_reconciliation, sql.FUNDING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, oracle):
    assert assert_same(job(spark, sf01), oracle, sf01) >= 0


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, oracle):
    assert assert_same(job(spark, odd), oracle, odd) >= 0


def test_key_collision_is_found(spark):
    # Made-up rows: two account tuples whose parts concatenate to the same text.
    df = spark.createDataFrame(
        [("ab", "c", "L1"), ("a", "bc", "L1"), ("ab", "c", "L1"), ("x", None, "L2")],
        "member_id string, account_id string, loan_id string")
    keyed = df.withColumn("account_key", F.sha2(F.concat("member_id", "account_id", "loan_id"),
                                                256))
    out = quality.surrogate_key_collisions(
        {"dim_account": (keyed, "account_key", ("member_id", "account_id", "loan_id"))}).collect()
    assert [(r.table_name, r.distinct_tuples) for r in out] == [("dim_account", 2)]


def test_validate_gold_reports_every_check(spark, sf01):
    out = {r.check_name: r.violations for r in jobs.validate_gold(spark, sf01).collect()}
    assert set(out) == {"campaign_grain_unique", "campaign_subcount_le_total", "score_present",
                        "score_in_range", "grade_matches_score"}
    assert out["campaign_grain_unique"] == 0
    assert out["campaign_subcount_le_total"] == 0
    assert out["score_in_range"] == 0
    assert out["grade_matches_score"] == 0


def test_validate_gold_counts_violations(spark):
    campaign = spark.createDataFrame(
        [("CA", 1, "Youngsters", "202001", 2, 1, 1, 0, 0),
         ("CA", 1, "Youngsters", "202001", 2, 1, 1, 0, 0),
         (None, None, None, None, 1, 2, 0, 0, 0)],
        "state string, employment_length int, age_bracket string, year_month string, "
        "total_borrowers long, total_premium_borrowers long, total_late_borrowers long, "
        "total_home_owners long, total_derogatory_borrowers long")
    from decimal import Decimal
    score = spark.createDataFrame(
        [(Decimal("700"), "A"), (Decimal("700"), "B"), (None, None), (Decimal("100"), "E")],
        "loan_score decimal(20,4), loan_final_grade string")
    out = {r.check_name: r.violations for r in quality.validate_gold(campaign, score).collect()}
    assert out == {"campaign_grain_unique": 2, "campaign_subcount_le_total": 1,
                   "score_present": 1, "score_in_range": 1, "grade_matches_score": 1}
