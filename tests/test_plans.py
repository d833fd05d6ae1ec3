"""Physical plans: no cartesian products, no Python UDFs, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from creditloom.functions.cleaning import join_key, packed_key, unpacked_key
from creditloom.operators import dimensions as dims
from creditloom.operators import reports, scoring
from creditloom.operators.star import FACT_COLUMNS, FACT_SCHEMA, Star, build_fact_loan
from creditloom.plans import jobs
from creditloom.plans.deliveries import NUMBER, completed_facts
from creditloom.sources.feeds import read_feed
from creditloom.sources.storage import TableStore
from tests.test_cardinality import _write_feeds

COMPUTED = [
    jobs.late_loans_by_state_month, jobs.debt_and_income_by_state_month,
    jobs.employment_length_distribution, jobs.home_owners_by_state,
    jobs.premium_by_state_month, jobs.premium_average_age_by_state, jobs.payment_points,
    jobs.default_history_points, jobs.loan_score_by_loan, jobs.grade_distribution_by_state,
    jobs.score_vs_platform_grade, jobs.charge_off_rate_by_score_grade, jobs.investor_exposure,
    jobs.top_investors_by_funded, jobs.monthly_issuance_volume, jobs.interest_by_sub_grade,
    jobs.vintage_charge_off_rate, jobs.repeat_borrowers, jobs.purpose_mix_by_state,
    jobs.hardship_summary, jobs.installment_mismatch, jobs.approx_distinct_members_by_state,
    jobs.approx_income_quantiles_by_grade, jobs.heavy_hitter_investors,
    jobs.column_completeness, jobs.duplicate_rows_by_feed, jobs.feed_validation_report,
    jobs.fact_reconciliation, jobs.surrogate_key_collisions, jobs.funding_reconciliation,
    jobs.late_updates, jobs.status_snapshot_drift, jobs.status_transition_counts,
    jobs.pii_masked_customers, jobs.investor_visible_loans,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", COMPUTED, ids=[j.__name__ for j in COMPUTED])
def test_plan_has_no_cross_product_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_report_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.late_loans_by_state_month(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(
        r"FileScan parquet \[([^\]]*)\]", plan)
    assert schemas
    loans_scan = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
                  if "issue_date" in s]
    assert loans_scan and all("title" not in s and "purpose" not in s for s in loans_scan)
    assert "isnotnull(issue_date" in plan


@pytest.fixture
def shuffled(spark):
    """Plans as they are where no side of a join is small enough to be broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda df: _plan(df).count("Exchange hashpartitioning(")
    for name, value in before.items():
        spark.conf.set(name, value)


def _table(spark, *columns):
    return spark.createDataFrame([("1",) * len(columns)], list(columns))


def test_fact_build_shuffles_loans_once_for_all_tables_that_hold_the_loan_id(spark, shuffled):
    fact = build_fact_loan(
        _table(spark, "loan_id", "member_id", "account_id", *FACT_COLUMNS[5:]),
        _table(spark, "customer_key", "member_id"),
        _table(spark, "account_key", "loan_id", "member_id", "account_id"),
        _table(spark, "investor_loan_key", "loan_id"),
        _table(spark, "loan_defaulter_key", "loan_id", "member_id"),
        _table(spark, "payment_key", "loan_id", "member_id"))
    # The five dimensions and the loans once each, and the loans again after their customers.
    assert shuffled(fact) == 7
    assert [r.payment_key for r in fact.collect()] == ["1"]


def test_scorecard_rows_multiplied_by_member_are_not_shuffled(spark, shuffled):
    star = Star(
        _table(spark, "customer_key", *scoring.PERSON),
        _table(spark, "account_key", "member_id", *scoring._ACCOUNT_INPUTS),
        _table(spark, "investor_loan_key"),
        _table(spark, "loan_defaulter_key", "member_id", "loan_id", *scoring._HISTORY_INPUTS),
        _table(spark, *scoring._PAYMENT_INPUTS), _table(spark, *FACT_COLUMNS))
    # Both sides of each join, but for the last one only the accounts.
    assert shuffled(scoring.financial_health_points(star)) == 9


def test_borrowers_join_finished_payment_points(spark):
    star = Star(_table(spark, "customer_key", *scoring.PERSON), _table(spark, "account_key"),
                _table(spark, "investor_loan_key"), _table(spark, "loan_defaulter_key"),
                _table(spark, *scoring._PAYMENT_INPUTS), _table(spark, *FACT_COLUMNS))
    points = scoring.payment_points(star)
    # From the last join to the first.
    assert re.findall(r"Join Inner, \((\w+)_key#", _optimized(points)) == ["customer", "payment"]
    assert [tuple(r) for r in points.collect()] == [("1",) * 5 + (500, 100)]


def test_packed_keys_return_as_they_were(spark):
    keys = ["ab" * 32, "AB" * 32, "a" * 32, "", "é", "ab" * 33, None]
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select(
        "key", packed_key(F.col("key")).alias("packed"))
    found = rows.select("key", F.octet_length("packed").alias("size"),
                        unpacked_key(F.col("packed")).alias("again")).collect()
    assert [r.again for r in found] == keys
    assert found[0].size == 32


def test_join_keys_tell_keys_apart_in_few_bytes(spark):
    keys = ["ab" * 32, "ac" * 32, "AB" * 32, "ab" * 16, "", "é", None]
    found = spark.createDataFrame([(k,) for k in keys], "key string").select(
        join_key(F.col("key")).alias("short")).collect()
    assert len({None if r.short is None else bytes(r.short) for r in found}) == len(keys)
    assert len(found[0].short) == 16 and found[-1].short is None


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_do_not_move_whole_surrogate_keys(spark, sf001):
    star = jobs._star(spark, sf001)
    for report in (reports.derogatory_percentage(star), scoring.payment_points(star),
                   scoring.customer_total_score(star)):
        plan = _optimized(report)
        assert "unhex(substring(" in plan
        assert not re.search(r"unhex\(\w+_key#", plan)


def test_fact_load_hashes_its_keys_after_the_last_shuffle(spark, sf001, tmp_path, monkeypatch):
    written = {}
    monkeypatch.setattr(TableStore, "overwrite", lambda self, df, layer, name, *args, **kwargs:
                        written.setdefault(name, df) and str(tmp_path))
    loader = jobs._loader(spark, sf001)
    loader.current_dimensions(*(spec.table for spec in loader.dimensions))
    monkeypatch.setattr(type(loader), "_read_fact", lambda self, folder: None)
    loader.load_fact()
    above, below = _optimized(written["fact_loan"]).split("RebalancePartitions")
    assert above.count("sha2(") == 5 and "sha2(" not in below


def test_derived_columns_are_computed_after_the_layout(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "name string, state string")
    store = TableStore(str(tmp_path))
    df = rows.select(F.sha2("name", 256).alias("key"), "name", "state")
    folder = store.write(df, "silver", "people", ("state",), derived={"key": F.upper("name")})
    back = store.read("silver", "people", folder=folder, schema=df.schema, columns=df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == [
        ("A", "a", "x"), ("B", "b", "y"), ("C", "c", None)]


def test_scored_loans_are_told_apart_without_moving_their_texts(spark):
    loans = [("k",) * 5 + (1, 1, 36, 1.0, 1.0, None, "Current", purpose, title, "CASH")
             for purpose, title in (("car", None), (None, "car"), ("car", None))]
    star = Star(
        _table(spark, "customer_key", *scoring.PERSON).withColumn("customer_key", F.lit("k")),
        _table(spark, "account_key", "loan_id", *scoring._ACCOUNT_INPUTS).withColumn("account_key", F.lit("k")),
        _table(spark, "investor_loan_key"),
        _table(spark, "loan_defaulter_key", *scoring._HISTORY_INPUTS).withColumn("loan_defaulter_key", F.lit("k")),
        _table(spark, *scoring._PAYMENT_INPUTS).withColumn("payment_key", F.lit("k")),
        spark.createDataFrame(loans, FACT_SCHEMA))
    scores = scoring.loan_score_by_loan(star)
    assert scores.count() == 2
    assert not [line for line in _optimized(scores).splitlines() if "Aggregate [" in line and "title#" in line]


def test_loads_by_delivery_hash_keys_after_the_last_join(spark):
    folder = _write_feeds(spark, loans=2)
    tables = {spec.table: dims.build_dimension(read_feed(spark, folder, spec.feed), spec)
              for spec in (*dims.DIMENSIONS, dims.LOAN)}
    tables = {name: rows.withColumn(NUMBER, F.lit(1)) for name, rows in tables.items()}
    above, *below = _optimized(completed_facts(tables, 1)).split("Join Inner")
    assert above.count("sha2(") == 5 and not any("sha2(" in part for part in below)
