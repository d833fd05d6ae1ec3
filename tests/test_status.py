"""Status change feed: batch jobs against DuckDB, streams against the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloom.operators import status
from creditloom.operators import status_sql as sql
from creditloom.plans import jobs
from creditloom.sources.feeds import read_feed
from creditloom.streaming import status_stream
from tests.oracle import assert_same

CASES = [
    (jobs.status_updates_upsert, sql.STATUS_UPDATES_UPSERT_SQL),
    (jobs.investor_delinquency_alerts, sql.INVESTOR_DELINQUENCY_ALERTS_SQL),
    (jobs.late_updates, sql.LATE_UPDATES_SQL),
    (jobs.loan_status_history_scd2, sql.LOAN_STATUS_HISTORY_SCD2_SQL),
    (jobs.status_snapshot_drift, sql.STATUS_SNAPSHOT_DRIFT_SQL),
    (jobs.daily_status_counts_streaming, sql.DAILY_STATUS_COUNTS_SQL),
    (jobs.streaming_loan_status_latest, sql.STATUS_UPDATES_UPSERT_SQL),
    (jobs.status_transition_counts, sql.STATUS_TRANSITION_COUNTS_SQL),
    (jobs.monthly_delinquency_trend, sql.MONTHLY_DELINQUENCY_TREND_SQL),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, oracle):
    assert assert_same(job(spark, sf01), oracle, sf01) > 0


@pytest.mark.parametrize("job,oracle", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, job, oracle):
    assert assert_same(job(spark, odd), oracle, odd) > 0


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_and_batch_independent(spark, sf001):
    messages = read_feed(spark, sf001, "loan_status_updates")
    expected = _sorted(status.latest_status(messages))
    early, late = messages.randomSplit([0.5, 0.5], seed=7)
    state = None
    for part in (late, early, late):
        state = status.merge_current_state(state, part).checkpoint(eager=True)
    assert _sorted(state.select(*status.CURRENT_COLUMNS)) == expected


def test_history_merge_places_late_messages(spark, sf001):
    messages = read_feed(spark, sf001, "loan_status_updates")
    expected = _sorted(status.versions_from_points(status.status_points(messages)))
    first, second = messages.randomSplit([0.6, 0.4], seed=3)
    points = status.merge_status_points(None, first).checkpoint(eager=True)
    history = status.merge_history(None, points, first).checkpoint(eager=True)
    points = status.merge_status_points(points, second).checkpoint(eager=True)
    history = status.merge_history(history, points, second)
    assert _sorted(history) == expected


def _split_feed(spark, source: str, pieces: int) -> tuple[str, list[str]]:
    """Write the feed as several files in arrival order, each one a later delivery."""
    folder = tempfile.mkdtemp(prefix="feed-")
    messages = read_feed(spark, source, "loan_status_updates")
    ranked = messages.withColumn(
        "piece", F.ntile(pieces).over(Window.orderBy("received_at", "update_id")))
    parts = []
    for i in range(1, pieces + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("piece") == i).drop("piece").coalesce(1).write.parquet(path)
        parts.append(path)
    return folder, parts


def _land(spark, parts: list[str], inbox: str) -> None:
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)


def test_latest_stream_survives_restart(spark, sf001):
    _, parts = _split_feed(spark, sf001, 6)
    inbox = tempfile.mkdtemp(prefix="inbox-") + "/feed"
    table = tempfile.mkdtemp(prefix="latest-") + "/table"
    progress = tempfile.mkdtemp(prefix="progress-")
    _land(spark, parts[:2], inbox)
    status_stream.stream_latest_status(spark, inbox, table, progress, files_per_batch=1)
    _land(spark, parts[2:], inbox)
    status_stream.stream_latest_status(spark, inbox, table, progress, files_per_batch=1)
    status_stream.stream_latest_status(spark, inbox, table, progress, files_per_batch=1)
    expected = _sorted(status.latest_status(read_feed(spark, sf001, "loan_status_updates")))
    assert _sorted(status_stream.current_status(spark, table)) == expected


def test_latest_status_batch_replay_changes_nothing(spark, sf001):
    messages = read_feed(spark, sf001, "loan_status_updates")
    first, second = messages.randomSplit([0.5, 0.5], seed=11)
    table = tempfile.mkdtemp(prefix="latest-") + "/table"
    sink = status_stream.LatestStatusSink(table)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    expected = _sorted(status.latest_status(messages))
    assert _sorted(status_stream.current_status(spark, table)) == expected
    sink(first, 0)
    sink(second, 1)
    assert _sorted(status_stream.current_status(spark, table)) == expected


def test_daily_counts_stream_matches_one_message_at_a_time(spark, sf001):
    _, parts = _split_feed(spark, sf001, 5)
    inbox = tempfile.mkdtemp(prefix="inbox-") + "/feed"
    base = tempfile.mkdtemp(prefix="counts-")
    progress = tempfile.mkdtemp(prefix="progress-")
    _land(spark, parts[:3], inbox)
    status_stream.stream_daily_counts(spark, inbox, base, progress, files_per_batch=1)
    _land(spark, parts[3:], inbox)
    status_stream.stream_daily_counts(spark, inbox, base, progress, files_per_batch=2)
    got = _sorted(status_stream.daily_counts_table(spark, base))
    expected_df = status.daily_status_counts(read_feed(spark, sf001, "loan_status_updates"))
    assert got == _sorted(expected_df)
    emitted = status_stream.emitted_daily_counts(spark, base)
    assert emitted.count() == emitted.select("as_of_date", "loan_status").distinct().count()
    assert emitted.count() > 0
    watermark = read_feed(spark, sf001, "loan_status_updates").select(
        F.date_sub(F.max("as_of_date"), 7)).first()[0]
    assert emitted.where(F.col("as_of_date") >= F.lit(watermark)).count() == 0
    final = dict(((r[0], r[1]), r[2]) for r in expected_df.collect())
    for r in emitted.collect():
        assert r.accepted_updates == final[(r.as_of_date, r.loan_status)]


def test_daily_counts_batch_replay_changes_nothing(spark, sf001):
    messages = read_feed(spark, sf001, "loan_status_updates")
    base = tempfile.mkdtemp(prefix="counts-")
    sink = status_stream.DailyCountsSink(base)
    sink(messages, 0)
    sink(messages, 0)
    got = _sorted(status_stream.daily_counts_table(spark, base))
    assert got == _sorted(status.daily_status_counts(messages))


def test_late_updates_independent_of_bucket_size(spark, sf01):
    messages = read_feed(spark, sf01, "loan_status_updates")
    coarse = _sorted(status.late_updates(messages, bucket_seconds=10**8))
    assert _sorted(status.late_updates(messages, bucket_seconds=60)) == coarse
    assert _sorted(status.late_updates(messages, bucket_seconds=1)) == coarse
    assert len(coarse) > 0


def test_history_and_upsert_jobs_rerun_to_the_same_table(spark, sf001):
    for job in (jobs.loan_status_history_scd2, jobs.status_updates_upsert):
        first = _sorted(job(spark, sf001))
        assert _sorted(job(spark, sf001)) == first


def _feed_folder(spark, source: str, pieces: int) -> str:
    """A landing folder whose status feed is a folder of part files."""
    _, parts = _split_feed(spark, source, pieces)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(spark, parts, f"{landing}/loan_status_updates.parquet")
    return landing


def test_streams_read_a_feed_of_several_files(spark, sf001):
    landing = _feed_folder(spark, sf001, 3)
    messages = read_feed(spark, sf001, "loan_status_updates")
    latest = jobs.streaming_loan_status_latest(spark, landing)
    assert _sorted(latest) == _sorted(status.latest_status(messages))
    counts = jobs.daily_status_counts_streaming(spark, landing)
    assert _sorted(counts) == _sorted(status.daily_status_counts(messages))


def test_latest_status_survives_lost_stream_progress(spark, sf001):
    feed = f"{_feed_folder(spark, sf001, 3)}/loan_status_updates.parquet"
    table = tempfile.mkdtemp(prefix="latest-") + "/table"
    expected = _sorted(status.latest_status(read_feed(spark, sf001, "loan_status_updates")))
    for _ in range(2):
        progress = tempfile.mkdtemp(prefix="progress-")
        status_stream.stream_latest_status(spark, feed, table, progress, files_per_batch=1)
        assert _sorted(status_stream.current_status(spark, table)) == expected


def test_days_are_emitted_after_a_first_batch_of_one_message(spark, sf001):
    messages = read_feed(spark, sf001, "loan_status_updates")
    first = messages.orderBy("received_at", "update_id").limit(1).checkpoint()
    rest = messages.join(first, "update_id", "left_anti").select(messages.columns)
    whole, split = (tempfile.mkdtemp(prefix="counts-") for _ in range(2))
    status_stream.DailyCountsSink(whole)(messages, 0)
    sink = status_stream.DailyCountsSink(split)
    sink(first, 0)
    sink(rest, 1)
    emitted = [_sorted(status_stream.emitted_daily_counts(spark, base).drop("batch"))
               for base in (whole, split)]
    assert emitted[0] == emitted[1] and emitted[0]


def test_alerts_over_batches_and_a_replay(spark, sf001):
    inbox, base, progress = (tempfile.mkdtemp(prefix="alerts-") for _ in range(3))
    _, parts = _split_feed(spark, sf001, 3)
    investors = read_feed(spark, sf001, "loan_investors")
    for part in reversed(parts):
        _land(spark, [part], inbox)
        status_stream.stream_investor_alerts(spark, inbox, investors, base, progress)
    sink = status_stream.InvestorAlertsSink(base, status_stream.funded_amounts(investors))
    sink(spark.read.parquet(parts[0]), 2)
    assert assert_same(status_stream.investor_alerts(spark, base),
                       sql.INVESTOR_DELINQUENCY_ALERTS_SQL, sf001) > 0


def test_late_messages_withdraw_alerts(spark):
    """The messages are made up for the test."""
    funded = spark.createDataFrame([("I1", "L1", 5)], "investor_id string, loan_id string, funded_amount bigint")
    sink = status_stream.InvestorAlertsSink(tempfile.mkdtemp(prefix="alerts-"), funded)

    def alerts_after(batch: int, *messages: tuple[int, str]) -> list[tuple[int, str]]:
        rows = [("L1", dt.date(2021, 1, day), dt.datetime(2021, 2, 1 + batch), batch, status)
                for day, status in messages]
        sink(spark.createDataFrame(rows, "loan_id string, as_of_date date, received_at timestamp, "
                                         "update_id long, loan_status string"), batch)
        found = status_stream.investor_alerts(spark, sink.base).orderBy("as_of_date").collect()
        return [(r.as_of_date.day, r.alert) for r in found]

    assert alerts_after(0, (1, "Current"), (2, "Current")) == []
    assert alerts_after(1, (9, " LATE (16-30 days)")) == [(9, "late")]
    assert alerts_after(2, (7, "Late (31-120 days)")) == [(7, "late")]
    assert alerts_after(3, (8, "Default"), (9, "Charged Off")) == [(7, "late"), (8, "charged_off")]
    assert alerts_after(3, (8, "Default"), (9, "Charged Off")) == [(7, "late"), (8, "charged_off")]
    assert alerts_after(4, (7, "Current"), (8, "Current")) == [(9, "charged_off")]
