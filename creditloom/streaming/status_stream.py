"""Structured Streaming jobs over the loan status change feed.

Both jobs read the feed as a file stream and apply each micro-batch with
``foreachBatch``.  Progress (which files were consumed) lives in the
stream's checkpoint folder, so a restart resumes after the last committed
batch; every batch's effect is idempotent, so a batch that is replayed after
a crash changes nothing a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators import status
from creditloom.sources.feeds import STATUS_UPDATES
from creditloom.sources.storage import (
    checkpoint_dir,
    latest_version,
    read_or_none,
    read_version,
    write_version,
)


def status_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """The change feed as a stream; ``files_per_batch`` bounds each micro-batch.

    ``source`` is a folder that receives feed files, or one feed file.
    """
    reader = spark.readStream.schema(STATUS_UPDATES).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream only takes folders and patterns; this pattern matches just ``source`` itself.
    source = source.rstrip("/")
    return reader.load(f"{source[:-1]}[{source[-1]}]")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- Latest status per loan -----------------------------------------------------------


@dataclass(frozen=True)
class LatestStatusSink:
    """Upserts each batch into the current-state table at ``table``.

    The table keeps two whole versions (see ``write_version``).  Each batch
    merges its messages into the newest one and stores the result as the
    next.  Merging keeps the latest message of each loan, so a batch that is
    replayed, or a feed that is read again from its start because the
    stream's progress was lost, leaves the state as it is.
    """

    table: str
    fmt: str = "parquet"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = latest_version(spark, self.table, self.fmt)
        current = read_version(spark, self.table, self.fmt, version=last)
        merged = status.merge_current_state(current, batch)
        write_version(merged, self.table, 0 if last is None else last + 1, self.fmt)


def upsert_status(spark: SparkSession, table: str, messages: DataFrame,
                  fmt: str = "parquet") -> DataFrame:
    """Merge a batch of messages into the current-state table outside a stream."""
    LatestStatusSink(table, fmt)(messages, 0)
    return current_status(spark, table, fmt)


def current_status(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest whole state of a current-state table, or None before the first batch."""
    stored = read_version(spark, table, fmt)
    return None if stored is None else stored.select(*status.CURRENT_COLUMNS)


def stream_latest_status(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, fmt: str = "parquet",
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the latest status per loan of everything consumed."""
    writer = (
        status_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(LatestStatusSink(table, fmt))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


# --- Per-day counts with a lateness cut-off -------------------------------------------


@dataclass(frozen=True)
class DailyCountsSink:
    """Counts accepted and dropped messages per business day and status.

    Three small tables under ``base`` hold the stream's state, each
    partitioned by batch id and written with dynamic partition overwrite, so
    replaying batch k rewrites only batch k's partition:

    * ``seen``: update ids first seen in the batch (redeliveries count once);
    * ``days``: per business day, the batch's first and last arrival;
    * ``counts``: the batch's accepted and dropped counts per day and status;
    * ``emitted``: days whose counts became final in the batch, emitted once.

    A message is judged against every earlier batch's arrivals and against
    earlier arrivals of its own batch, exactly as if messages were processed
    one at a time in arrival order.  A day is final once the watermark (the
    latest business date seen, minus the allowed lateness) has passed it:
    any later message for that day is dropped, so its accepted count can no
    longer change.
    """

    base: str
    allowed_lateness_days: int = 7

    def _read(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        df = read_or_none(spark, f"{self.base}/{name}")
        return None if df is None else df.where(F.col("batch") < batch_id).drop("batch")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{self.base}/{name}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["update_id"])
        seen = self._read(spark, "seen", batch_id)
        if seen is not None:
            fresh = fresh.join(seen, "update_id", "left_anti")
        fresh = fresh.select("update_id", "as_of_date", "received_at", "loan_status")
        checkpoint_dir(spark)
        fresh = fresh.checkpoint(eager=True)
        batch_days = fresh.groupBy("as_of_date").agg(
            F.min("received_at").alias("first_arrival"), F.max("received_at").alias("last_arrival"))
        days = batch_days
        earlier = self._read(spark, "days", batch_id)
        if earlier is not None:
            days = earlier.unionByName(batch_days).groupBy("as_of_date").agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"))
        counts = _judge(fresh, days, self.allowed_lateness_days)
        self._write(fresh.select("update_id"), "seen", batch_id)
        self._write(batch_days, "days", batch_id)
        self._write(counts, "counts", batch_id)
        self._emit(spark, days, earlier, batch_id)

    def _watermark(self, days: DataFrame):
        """The watermark every later message is certain to face.

        Later messages arrive no earlier than the latest arrival so far, and
        a message arriving at that same instant does not count as earlier, so
        only days first seen strictly before the latest arrival move it.
        """
        latest = days.select(F.max("last_arrival")).scalar()
        return days.where(F.col("first_arrival") < latest).select(
            F.date_sub(F.max("as_of_date"), self.allowed_lateness_days)).scalar()

    def _emit(self, spark: SparkSession, days: DataFrame, earlier: DataFrame | None,
              batch_id: int) -> None:
        """Write the days the watermark passed in this batch, with their counts so far."""
        counts = spark.read.parquet(f"{self.base}/counts").where(F.col("batch") <= batch_id)
        totals = counts.groupBy("as_of_date", "loan_status").agg(
            F.sum("accepted_updates").alias("accepted_updates"),
            F.sum("dropped_updates").alias("dropped_updates"))
        final = F.col("as_of_date") < self._watermark(days)
        if earlier is not None:
            # Before messages of two arrival times there is no watermark, and no day has been final.
            final = final & F.coalesce(F.col("as_of_date") >= self._watermark(earlier), F.lit(True))
        self._write(totals.where(final), "emitted", batch_id)


def _judge(messages: DataFrame, first_by_day: DataFrame, lateness: int) -> DataFrame:
    """Accepted and dropped counts of ``messages`` given all first arrivals per day."""
    span = first_by_day.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("as_of_date"))
    later_days = Window.orderBy(F.col("as_of_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cutoff = calendar.join(first_by_day, "as_of_date", "left").select(
        F.date_sub(F.col("as_of_date"), lateness + 1).alias("as_of_date"),
        F.min("first_arrival").over(later_days).alias("first_late_arrival"))
    rows = messages.join(cutoff, "as_of_date", "left")
    dropped = F.coalesce(F.col("first_late_arrival") < F.col("received_at"), F.lit(False))
    return rows.groupBy("as_of_date", "loan_status").agg(
        F.count_if(~dropped).alias("accepted_updates"),
        F.count_if(dropped).alias("dropped_updates"))


def stream_daily_counts(spark: SparkSession, source: str, base: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        allowed_lateness_days: int = 7) -> StreamingQuery:
    """Run the daily counts stream over everything available, then stop."""
    query = (
        status_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(DailyCountsSink(base, allowed_lateness_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def emitted_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Days emitted as final by the stream, each once, with the batch that emitted it."""
    return spark.read.parquet(f"{base}/emitted")


def daily_counts_table(spark: SparkSession, base: str, final_only: bool = False,
                       allowed_lateness_days: int = 7) -> DataFrame:
    """Counts so far per day and status, summed over batches.

    With ``final_only``, only days the watermark has passed (latest business
    date seen minus the allowed lateness) are returned: their accepted counts
    can no longer change.
    """
    counts = spark.read.parquet(f"{base}/counts")
    out = counts.groupBy("as_of_date", "loan_status").agg(
        F.sum("accepted_updates").alias("accepted_updates"),
        F.sum("dropped_updates").alias("dropped_updates"))
    if final_only:
        days = spark.read.parquet(f"{base}/days")
        watermark = days.select(
            F.date_sub(F.max("as_of_date"), allowed_lateness_days)).scalar()
        out = out.where(F.col("as_of_date") < watermark)
    return out


# --- Alerts to investors --------------------------------------------------------------

ALERTS = "investor_id string, loan_id string, as_of_date date, alert string, funded_amount bigint, batch bigint"


@dataclass(frozen=True)
class InvestorAlertsSink:
    """Tells investors when a loan they funded turns late or is charged off.

    ``funded`` has investor_id, loan_id and funded_amount.  Two tables under
    ``base`` grow by one partition a batch, which a replay rewrites:

    * ``points``: the messages that counted, per loan and business date;
    * ``alerts``: what the batch changed.  A late message can raise an alert
      and disprove others; a withdrawn one is stored with a NULL ``alert``.

    Only loans with a message in the batch are judged again.
    """

    base: str
    funded: DataFrame

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        new = status.status_points(batch).checkpoint()
        stored = read_or_none(spark, f"{self.base}/points")
        merged, known = new, new.where("false")
        if stored is not None:
            earlier = stored.where(F.col("batch") < batch_id).join(
                new.select("loan_id").distinct(), "loan_id", "left_semi")
            known = status.merge_status_points(None, earlier)
            merged = status.merge_status_points(earlier, new)
        before = status.delinquency_alerts(known).withColumnRenamed("alert", "before")
        changed = (status.delinquency_alerts(merged)
                   .join(before, ["loan_id", "as_of_date"], "full")
                   .where(~F.col("alert").eqNullSafe(F.col("before"))).drop("before"))
        alerts = changed.join(self.funded, "loan_id").select(
            "investor_id", "loan_id", "as_of_date", "alert", "funded_amount")
        for name, rows in (("alerts", alerts), ("points", new)):
            (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .parquet(f"{self.base}/{name}"))


def funded_amounts(investor_lines: DataFrame) -> DataFrame:
    """What each investor put into each loan, repeated feed rows counted once."""
    return (investor_lines.where(F.col("investor_id").isNotNull()).distinct()
            .groupBy("investor_id", "loan_id")
            .agg(F.coalesce(F.sum(F.col("loan_funded_amt").cast("bigint")), F.lit(0))
                 .alias("funded_amount")))


def stream_investor_alerts(spark: SparkSession, source: str, investor_lines: DataFrame, base: str,
                           checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Bring the stored alerts up to date with all messages available, then stop."""
    sink = InvestorAlertsSink(base, funded_amounts(investor_lines))
    return _run(status_stream(spark, source, files_per_batch).writeStream.foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def investor_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts that stand: investor_id, loan_id, as_of_date, alert, funded_amount."""
    changes = spark.read.schema(ALERTS).parquet(f"{base}/alerts")
    last = F.max_by(F.struct("alert", "funded_amount"), "batch").alias("last")
    return (changes.groupBy("investor_id", "loan_id", "as_of_date").agg(last)
            .where(F.col("last.alert").isNotNull())
            .select("investor_id", "loan_id", "as_of_date", "last.*"))
