"""Campaign reports and the two-latest-years reports against DuckDB."""

from __future__ import annotations

import pytest

from creditloom.operators import reports_sql as sql
from creditloom.operators import star_sql
from creditloom.plans import jobs
from tests.oracle import assert_same

# Rounded measures may differ by one unit in the last place between engines.
ROUNDED = 0.0100001

CASES = [
    (jobs.late_loans_by_state_month, sql.LATE_LOANS_BY_STATE_MONTH_SQL, 1e-6),
    (jobs.debt_and_income_by_state_month, sql.DEBT_AND_INCOME_BY_STATE_MONTH_SQL, ROUNDED),
    (jobs.employment_length_distribution, sql.EMPLOYMENT_LENGTH_DISTRIBUTION_SQL, 1e-6),
    (jobs.home_owners_by_state, sql.HOME_OWNERS_BY_STATE_SQL, 1e-6),
    (jobs.delinquency_by_state_month, sql.DELINQUENCY_BY_STATE_MONTH_SQL, ROUNDED),
    (jobs.derogatory_borrowers_by_state_month, sql.DEROGATORY_BORROWERS_BY_STATE_MONTH_SQL,
     1e-6),
    (jobs.late_fees_by_state_month, sql.LATE_FEES_BY_STATE_MONTH_SQL, 1e-6),
    (jobs.borrower_campaign_gold, sql.BORROWER_CAMPAIGN_GOLD_SQL, ROUNDED),
    (jobs.hardship_borrowers, sql.HARDSHIP_BORROWERS_SQL, 1e-6),
    (jobs.borrower_campaign_lineage, sql.BORROWER_CAMPAIGN_LINEAGE_SQL, 1e-6),
    (jobs.premium_by_state_month, sql.PREMIUM_BY_STATE_MONTH_SQL, 1e-6),
    (jobs.premium_campaign_gold, sql.PREMIUM_CAMPAIGN_GOLD_SQL, 1e-6),
    (jobs.premium_average_age_by_state, sql.PREMIUM_AVERAGE_AGE_BY_STATE_SQL, 1e-6),
    (jobs.recent_two_years_fact, star_sql.RECENT_TWO_YEARS_FACT_SQL, 1e-6),
    (jobs.top_states_on_time, sql.TOP_STATES_ON_TIME_SQL, 1e-9),
    (jobs.campaign_borrowers_rollup, sql.CAMPAIGN_BORROWERS_ROLLUP_SQL, 1e-6),
    (jobs.top_states_debt_to_income, sql.TOP_STATES_DEBT_TO_INCOME_SQL, 1e-9),
    (jobs.customers_by_employment_length, sql.CUSTOMERS_BY_EMPLOYMENT_LENGTH_SQL, 1e-6),
    (jobs.low_delinquency_customers, sql.LOW_DELINQUENCY_CUSTOMERS_SQL, 1e-6),
    (jobs.derogatory_percentage, sql.DEROGATORY_PERCENTAGE_SQL, 1e-9),
    (jobs.premium_ratio, sql.PREMIUM_RATIO_SQL, 1e-9),
    (jobs.premium_percentage_by_region, sql.PREMIUM_PERCENTAGE_BY_REGION_SQL, 1e-9),
]


@pytest.mark.parametrize("job,oracle,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, job, oracle, tol):
    df = job(spark, sf01)
    if "ingestion_date" in df.columns:
        df = df.drop("ingestion_date")
    assert assert_same(df, oracle, sf01, tol=tol) > 0


@pytest.mark.parametrize("job,oracle,tol", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_report_on_odd_rows(spark, odd, job, oracle, tol):
    df = job(spark, odd)
    assert assert_same(df, oracle, odd, tol=tol) > 0


def test_reports_sorted_by_month(spark, sf001):
    months = [r.month for r in jobs.late_loans_by_state_month(spark, sf001).collect()]
    assert months == sorted(months)
    fees = [r.total_received_late_fee for r in jobs.late_fees_by_state_month(spark, sf001).collect()]
    known = [f for f in fees if f is not None]
    assert known == sorted(known, reverse=True)
    assert all(f is None for f in fees[len(known):])
