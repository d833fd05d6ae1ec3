"""Loan book, investor and privacy queries against DuckDB; sketches against exact values."""

from __future__ import annotations

import math

import pytest

from creditloom.operators import portfolio_sql as sql
from creditloom.plans import jobs
from tests.oracle import assert_same, duck_rows

CASES = [
    (jobs.investor_visible_loans, sql.INVESTOR_VISIBLE_LOANS_SQL),
    (jobs.investor_exposure, sql.INVESTOR_EXPOSURE_SQL),
    (jobs.top_investors_by_funded, sql.TOP_INVESTORS_BY_FUNDED_SQL),
    (jobs.monthly_issuance_volume, sql.MONTHLY_ISSUANCE_VOLUME_SQL),
    (jobs.interest_by_sub_grade, sql.INTEREST_BY_SUB_GRADE_SQL),
    (jobs.vintage_charge_off_rate, sql.VINTAGE_CHARGE_OFF_RATE_SQL),
    (jobs.repeat_borrowers, sql.REPEAT_BORROWERS_SQL),
    (jobs.purpose_mix_by_state, sql.PURPOSE_MIX_BY_STATE_SQL),
    (jobs.hardship_summary, sql.HARDSHIP_SUMMARY_SQL),
    (jobs.installment_mismatch, sql.INSTALLMENT_MISMATCH_SQL),
    (jobs.pii_masked_customers, sql.PII_MASKED_CUSTOMERS_SQL),
    (jobs.investor_concentration_by_state, sql.INVESTOR_CONCENTRATION_BY_STATE_SQL),
    (jobs.investor_realised_return, sql.INVESTOR_REALISED_RETURN_SQL),
    (jobs.expected_installments_by_month, sql.EXPECTED_INSTALLMENTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, oracle):
    assert assert_same(job(spark, sf01), oracle, sf01, tol=1e-4) > 0


@pytest.mark.parametrize("job,oracle", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd, job, oracle):
    assert assert_same(job(spark, odd), oracle, odd, tol=1e-4) > 0


def test_top_investors_ranked(spark, sf01):
    rows = jobs.top_investors_by_funded(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == 20
    totals = [r.funded_total for r in rows]
    assert totals == sorted(totals, reverse=True)


def test_approx_distinct_members_within_five_percent(spark, sf01):
    got = {r.state: r.approx_members
           for r in jobs.approx_distinct_members_by_state(spark, sf01).collect()}
    _, exact = duck_rows(sql.EXACT_MEMBERS_BY_STATE_SQL, sf01)
    assert set(got) == {s for s, _ in exact}
    for state, members in exact:
        assert abs(got[state] - members) <= 0.05 * members, (state, got[state], members)


def test_income_quantiles_within_rank_bound(spark, sf01):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW account_details AS SELECT * FROM read_parquet('{sf01}/account_details.parquet')")
    rows = jobs.approx_income_quantiles_by_grade(spark, sf01).collect()
    assert rows
    for r in rows:
        grade = None if r.grade is None else r.grade.replace("'", "''")
        cond = "grade IS NULL" if grade is None else f"grade = '{grade}'"
        values = sorted(v for (v,) in con.execute(
            f"SELECT annual_inc FROM account_details WHERE {cond} AND annual_inc IS NOT NULL"
        ).fetchall())
        n = len(values)
        assert r.income_rows == n
        for q, got in ((0.5, r.income_p50), (0.9, r.income_p90)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= n / 100 + 1e-9


def test_heavy_hitters_cover_every_one_percent_investor(spark, sf01):
    got = {r.investor_id: r for r in jobs.heavy_hitter_investors(spark, sf01).collect()}
    _, counts = duck_rows(sql.INVESTOR_LINE_COUNTS_SQL, sf01)
    total = counts[0][2]
    for investor, lines, _ in counts:
        if lines >= 0.01 * total:
            assert investor in got
            assert abs(got[investor].approx_lines - lines) <= 0.001 * total
        if lines < 0.009 * total:
            assert investor not in got


def test_expected_losses(spark, sf01):
    losses = jobs.expected_loss_of_running_loans(spark, sf01).toPandas()
    assert assert_same(spark.createDataFrame(losses[["loan_id", "owed_amount"]]),
                       sql.OWED_BY_RUNNING_LOANS_SQL, sf01, tol=1e-4) == len(losses)
    forecast = jobs.expected_installments_by_month(spark, sf01).toPandas()
    assert math.isclose(losses.owed_amount.sum(), forecast.expected_amount.sum(), rel_tol=1e-9)
    assert (losses.expected_loss == losses.default_probability * losses.owed_amount).all()
    _, [(charged_off,)] = duck_rows("""
        SELECT avg(CAST(lower(trim(loan_status)) <> 'fully paid' AS INTEGER)) FROM loan_details
        WHERE lower(trim(loan_status)) IN ('fully paid', 'charged off', 'default')""", sf01)
    assert charged_off / 2 < losses.default_probability.mean() < 2 * charged_off
    _, statuses = duck_rows("""
        SELECT loan_id, bool_and(lower(trim(loan_status)) <> 'current') FROM loan_details
        GROUP BY loan_id""", sf01)
    late = losses.loan_id.map(dict(statuses))
    ranks = losses.default_probability.rank()
    pairs = late.sum() * (~late.astype(bool)).sum()
    assert (ranks[late.astype(bool)].sum() - late.sum() * (late.sum() + 1) / 2) / pairs > 0.58
