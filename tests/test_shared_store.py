"""Runs that load and read the same stored tables at the same time.

All feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from creditloom.operators import dimensions as dims
from creditloom.plans import jobs
from creditloom.plans.loader import LayerLoader
from creditloom.sources.storage import TableStore, store_for_source
from tests.test_cardinality import _write_feeds

JOBS = ("late_loans_by_state_month", "ingest_customers", "premium_ratio", "daily_refresh_run",
        "home_owners_by_state", "build_fact_loan")

ONE_JOB = """
import sys
from creditloom.plans import jobs
from creditloom.session import local_session
spark = local_session(2, 4)
spark.conf.set("spark.creditloom.root", sys.argv[3])
rows = getattr(jobs, sys.argv[1])(spark, sys.argv[2]).drop("ingestion_date").collect()
print("RESULT", sorted(map(str, rows)))
"""


def _result(out: str) -> str:
    return next(line for line in out.splitlines() if line.startswith("RESULT"))


def test_processes_share_a_new_landing_folder(spark, tmp_path):
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)

    def run(name: str) -> str:
        env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
        done = subprocess.run([sys.executable, "-c", ONE_JOB, name, folder, f"{tmp_path}/store"],
                              capture_output=True, text=True, env=env, cwd=tmp_path, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
        return _result(done.stdout)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        together = dict(zip(JOBS, pool.map(run, JOBS)))
    for name in JOBS:
        rows = getattr(jobs, name)(spark, folder).drop("ingestion_date").collect()
        assert together[name] == f"RESULT {sorted(map(str, rows))}", name


def test_reader_keeps_the_version_it_began_with(spark, tmp_path):
    store = TableStore(f"{tmp_path}/store")
    store.overwrite(spark.range(5), "silver", "numbers")
    before = store.read("silver", "numbers")
    store.overwrite(spark.range(3), "silver", "numbers")
    assert (before.count(), store.read("silver", "numbers").count()) == (5, 3)


def test_candidate_is_invisible_until_accepted(spark, tmp_path):
    store = TableStore(f"{tmp_path}/store")
    with pytest.raises(LookupError):
        store.read("silver", "numbers")
    folder = store.write(spark.range(5), "silver", "numbers")
    assert not store.exists("silver", "numbers")
    store.accept("silver", "numbers", folder)
    assert store.read("silver", "numbers").count() == 5


def test_refresh_shows_its_tables_at_once_and_earlier_runs_come_back(spark, tmp_path, monkeypatch):
    store = TableStore(f"{tmp_path}/store")
    folder = _write_feeds(spark, loans=2, investors_per_loan=2)
    first = LayerLoader(spark, store, folder, at=dt.datetime(2021, 3, 31))
    counts = first.refresh().collect()
    stamp = store.read("silver", "dim_account").first().ingestion_date

    second = LayerLoader(spark, store, _write_feeds(spark, loans=3), at=dt.datetime(2021, 4, 1))
    with monkeypatch.context() as m:
        m.setattr(LayerLoader, "load_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            second.refresh()
    assert first.row_counts().collect() == counts

    assert second.refresh().collect() != counts
    store.publish_run(str(first.at))
    assert first.row_counts().collect() == counts
    assert store.read("silver", "dim_account").first().ingestion_date == stamp
    with pytest.raises(LookupError):
        store.publish_run("a run that never was")


def test_single_table_reports_load_one_table(spark):
    folder = _write_feeds(spark, loans=2)
    assert jobs.premium_average_age_by_state(spark, folder).count() == 1
    stored = store_for_source(spark, folder).current()
    assert set(stored) == {("silver", dims.CUSTOMER.table)}


def test_a_new_thread_can_store_and_read(spark, tmp_path):
    def store_and_count() -> int:
        store = TableStore(str(tmp_path))
        store.overwrite(spark.range(3), "silver", "numbers")
        return store.read("silver", "numbers").count()

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(store_and_count).result() == 3
