"""The stored silver star: reuse, reload, resumed refreshes and published tables.

All feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pytest

from creditloom.operators import reports
from creditloom.plans import jobs
from creditloom.plans.loader import GOLD_TABLES, LayerLoader
from creditloom.sources.feeds import CUSTOMERS, FEEDS
from creditloom.sources.storage import TableStore, store_for_source
from tests.test_cardinality import _write_feeds

AT = dt.datetime(2021, 3, 31, 6, 0, 0)


def _files(store: TableStore, *tables: tuple[str, str]) -> dict[str, float]:
    return {path: os.path.getmtime(path) for layer, name in tables
            for path in glob.glob(f"{store.path(layer, name)}/**/*.parquet", recursive=True)}


SILVER = [("silver", name) for name in ("dim_customer", "dim_account", "dim_investor_loan",
                                        "dim_loan_defaulter", "dim_payment", "fact_loan")]


def test_star_is_stored_once_and_follows_its_feeds(spark):
    folder = _write_feeds(spark, loans=1, investors_per_loan=2)
    store = store_for_source(spark, folder)
    assert jobs.late_loans_by_state_month(spark, folder).first().total_loans == 2
    before = _files(store, *SILVER)
    assert jobs.premium_ratio(spark, folder).first().premium_ratio == 1.0
    assert before and _files(store, *SILVER) == before

    # A second investor feed file brings one more line; only what depends on it is loaded again.
    spark.createDataFrame([("IL9", "LN1", "IV9", 5000, "Individual", "40", "NY", "USA")],
                          FEEDS["loan_investors"]).write.mode("append").parquet(
        f"{folder}/loan_investors.parquet")
    assert jobs.late_loans_by_state_month(spark, folder).first().total_loans == 3
    after = _files(store, *SILVER)
    for name, same in (("dim_account", True), ("dim_investor_loan", False), ("fact_loan", False)):
        kept = {p for p in before if f"/{name}/" in p} == {p for p in after if f"/{name}/" in p}
        assert kept == same, name


def test_report_reads_only_the_fact_columns_it_needs(spark, sf001):
    plan = jobs.premium_ratio(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [re.findall(r"(\w+)#", line.split("]")[0]) for line in plan.splitlines()
             if "FileScan" in line and "issue_date#" in line.split("]")[0]]
    assert scans and all(set(cols) <= {"customer_key", "issue_date"} for cols in scans)


def test_stopped_refresh_resumes_where_it_stopped(spark, tmp_path, monkeypatch):
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)
    monkeypatch.setattr(jobs, "store_for_source", lambda *_: TableStore(f"{tmp_path}/resumed"))
    load_gold = LayerLoader.load_gold

    def stopping(self, name, *args):
        if name == "loan_score":
            raise RuntimeError("stopped")
        return load_gold(self, name, *args)

    with monkeypatch.context() as m:
        m.setattr(LayerLoader, "load_gold", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.daily_refresh_run(spark, folder, at=AT)
    finished = [*SILVER, ("gold", "borrower_campaign")]
    store = TableStore(f"{tmp_path}/resumed")
    before = _files(store, *finished)
    resumed = jobs.daily_refresh_run(spark, folder, at=AT).collect()
    assert before and _files(store, *finished) == before

    clean = TableStore(f"{tmp_path}/clean")
    assert resumed == LayerLoader(spark, clean, folder, at=AT).refresh().collect()
    for name, *_ in GOLD_TABLES:
        rows = [sorted(map(str, s.read("gold", name).collect())) for s in (store, clean)]
        assert rows[0] == rows[1]


def test_published_tables_tell_empty_from_missing_states(spark):
    folder = _write_feeds(spark, loans=1)
    # The customer key needs a state, so only '' can reach the gold tables.
    spark.createDataFrame([("CU1", "MB1", "Ana", "Lee", "TRUE", 30, "", "USA")], CUSTOMERS) \
        .write.mode("overwrite").parquet(f"{folder}/loan_customer_data.parquet")
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in jobs.publish_gold(spark, folder).collect()}
        assert counts == {"borrower_campaign": 1, "loan_score": 1, "premium_campaign": 1}
        row = spark.table("borrower_campaign").first()
        assert (row.state, row.year_month, row.total_borrowers) == ("", "202003", 1)


def test_campaign_reports_from_stored_tables(spark):
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)
    first = jobs.campaign_reports_from_silver(spark, folder).collect()
    assert [r.row_count for r in first] == [1] * 10
    before = _files(store_for_source(spark, folder), *SILVER)
    assert jobs.campaign_reports_from_silver(spark, folder).collect() == first
    assert _files(store_for_source(spark, folder), *SILVER) == before


def test_reports_on_one_borrower_with_two_loans(spark):
    """Two running loans of 300 a month for 36 months from March 2020, two investors in each."""
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)
    owed = {r.month: (r.loans, r.expected_amount)
            for r in jobs.expected_installments_by_month(spark, folder).collect()}
    assert set(owed.values()) == {(2, 600.0)}
    assert (min(owed), max(owed), len(owed)) == ("202104", "202303", 24)
    shares = jobs.investor_concentration_by_state(spark, folder).collect()
    assert {(r.investor_id, r.state, r.loans, r.funded_amount, r.state_share) for r in shares} == {
        ("IV0", "CA", 2, 10000, 1.0), ("IV1", "CA", 2, 10000, 1.0)}
    assert jobs.investor_realised_return(spark, folder).count() == 0
    assert jobs.premium_conversion_targets(spark, folder).count() == 0
    lineage = jobs.borrower_campaign_lineage(spark, folder).collect()
    assert {(r.loan_id, r.customer_id, r.joined_rows) for r in lineage} == {
        ("LN1", "CU1", 2), ("LN2", "CU1", 2)}
    migration = jobs.grade_migration_by_vintage(spark, folder).collect()
    assert [(r.issue_year, r.grade, r.loans, r.charged_off) for r in migration] == [
        (2020, "B", 2, 0)]
    trend = jobs.monthly_delinquency_trend(spark, folder).collect()
    assert [tuple(r) for r in trend] == [("202003", "202003", 1, 0, 0, 0.0)]


def test_campaign_reports_join_their_rows_once(spark, monkeypatch):
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)
    star_rows, joins = reports.star_rows, []
    monkeypatch.setattr(reports, "star_rows",
                        lambda star, **joined: joins.append(joined) or star_rows(star, **joined))
    jobs.campaign_reports_from_silver(spark, folder)
    assert joins == [{"defaulter": True, "dated": True}, {"account": True}]
    store = store_for_source(spark, folder)
    for name, query in (("late_loans_by_state_month", jobs.late_loans_by_state_month),
                        ("delinquency_by_state_month", jobs.delinquency_by_state_month),
                        ("home_owners_by_state", jobs.home_owners_by_state),
                        ("premium_campaign_gold", jobs.premium_campaign_gold)):
        expected = query(spark, folder)
        assert store.read("reports", name).select(expected.columns).collect() == expected.collect()
