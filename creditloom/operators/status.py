"""The loan status change feed: current state, history and late arrivals.

A message repeats the whole row when it is redelivered, with the same
``update_id``.  The winning message of a loan is the one with the greatest
(as_of_date, received_at, update_id); picking it is an aggregation, so each
task keeps one candidate per loan before the shuffle and no loan's messages
ever need to sit together in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.cleaning import is_charged_off, issue_month, normalized_status

CURRENT_COLUMNS = ("loan_id", "loan_status", "total_pymnt_rec", "last_pymnt_amnt", "last_pymnt_d",
                   "as_of_date", "received_at", "update_id")
ORDER = ("as_of_date", "received_at", "update_id")


def _winner(order: tuple[str, ...], payload: tuple[str, ...]) -> Column:
    """The payload of the row with the greatest ``order`` tuple, as a struct."""
    return F.max_by(F.struct(*payload), F.struct(*order))


def latest_status(messages: DataFrame) -> DataFrame:
    """One row per loan: its winning message, values as sent (NULLs included)."""
    payload = tuple(c for c in CURRENT_COLUMNS if c != "loan_id")
    out = messages.groupBy("loan_id").agg(_winner(ORDER, payload).alias("w"))
    return out.select("loan_id", *[F.col(f"w.{c}").alias(c) for c in payload])


def merge_current_state(current: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Upsert messages into a current-state table.

    Merging is choosing the winner over the stored rows and the new messages
    together, so a late message never replaces newer state and applying the
    same messages again, in any batches, changes nothing.
    """
    incoming = messages.select(*CURRENT_COLUMNS)
    both = incoming if current is None else current.select(*CURRENT_COLUMNS).unionByName(incoming)
    return latest_status(both)


def late_updates(messages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Messages that arrived after a newer message of the same loan had arrived.

    For each message, the greatest business date among the same loan's
    messages received strictly earlier is a running maximum in arrival
    order.  A loan may hold a large share of all messages, so no window spans
    a whole loan: arrivals are cut into time buckets, the running maximum is
    taken inside each (loan, bucket) and, separately, across the per-bucket
    maxima of a loan, a table with one row per loan and bucket in which the
    loan had traffic (bounded by the calendar, not by the message count).
    """
    once = messages.dropDuplicates(["update_id"])
    arrival = F.unix_micros(F.col("received_at"))
    rows = once.select("update_id", "loan_id", "as_of_date", "received_at",
                       arrival.alias("t"),
                       F.floor(arrival / (bucket_seconds * 1_000_000)).alias("bucket"))
    within = Window.partitionBy("loan_id", "bucket").orderBy("t").rangeBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("newer_in_bucket", F.max("as_of_date").over(within))
    per_bucket = rows.groupBy("loan_id", "bucket").agg(F.max("as_of_date").alias("bucket_max"))
    before = Window.partitionBy("loan_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select("loan_id", "bucket",
                                F.max("bucket_max").over(before).alias("newer_before"))
    out = rows.join(carried, ["loan_id", "bucket"]).select(
        "update_id", "loan_id", "as_of_date", "received_at",
        F.greatest("newer_in_bucket", "newer_before").alias("newer_as_of_date"))
    return out.where(F.col("newer_as_of_date") > F.col("as_of_date"))


# --- Versioned history ----------------------------------------------------------------

POINT_COLUMNS = ("loan_id", "as_of_date", "received_at", "update_id", "loan_status")


def status_points(messages: DataFrame) -> DataFrame:
    """Per loan and business date, the one message that counts for the history."""
    rows = messages.where(F.col("loan_status").isNotNull())
    out = rows.groupBy("loan_id", "as_of_date").agg(
        _winner(("received_at", "update_id"), ("received_at", "update_id", "loan_status"))
        .alias("w"))
    return out.select("loan_id", "as_of_date", "w.received_at", "w.update_id", "w.loan_status")


def versions_from_points(points: DataFrame) -> DataFrame:
    """Collapse runs of equal status into versions with validity dates.

    Windows are partitioned by loan.  Points hold one row per loan and
    business date, so even the busiest loan has at most one row per calendar
    day in its window.
    """
    by_date = Window.partitionBy("loan_id").orderBy("as_of_date")
    changed = F.lag("loan_status").over(by_date)
    starts = points.select(
        "loan_id", "as_of_date", "loan_status",
        F.when(changed.isNull() | (changed != F.col("loan_status")), 1).otherwise(0)
        .alias("starts"))
    starts = starts.where(F.col("starts") == 1)
    by_start = Window.partitionBy("loan_id").orderBy("as_of_date")
    return starts.select(
        "loan_id",
        F.row_number().over(by_start).cast("int").alias("version"),
        "loan_status",
        F.col("as_of_date").alias("valid_from"),
        F.lead("as_of_date").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def status_transitions(points: DataFrame) -> DataFrame:
    """How often a loan's status changed from one value to another (roll rates).

    Each change between consecutive kept messages of a loan is one
    transition, so these are the version-to-version steps of the history.
    """
    by_date = Window.partitionBy("loan_id").orderBy("as_of_date")
    steps = points.select("loan_id", F.lag("loan_status").over(by_date).alias("from_status"),
                          F.col("loan_status").alias("to_status"))
    changed = steps.where(F.col("from_status").isNotNull()
                          & (F.col("from_status") != F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("loan_id").alias("loans"))


def delinquency_alerts(points: DataFrame) -> DataFrame:
    """Dates on which a loan turned late or was charged off: loan_id, as_of_date, alert.

    Later messages of the same kind in a row raise no further alert.
    """
    status = normalized_status(F.col("loan_status"))
    kind = F.when(is_charged_off(F.col("loan_status")), "charged_off").when(
        status.startswith("late"), "late")
    before = F.lag("alert").over(Window.partitionBy("loan_id").orderBy("as_of_date"))
    return (points.select("loan_id", "as_of_date", kind.alias("alert")).withColumn("before", before)
            .where(F.col("alert").isNotNull() & ~F.col("alert").eqNullSafe(F.col("before")))
            .drop("before"))


def merge_status_points(stored: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Add new messages to the stored per-date points; the later arrival wins a date."""
    incoming = status_points(messages)
    if stored is None:
        return incoming
    both = stored.select(*POINT_COLUMNS).unionByName(incoming.select(*POINT_COLUMNS))
    return status_points(both)


def merge_history(stored_history: DataFrame | None, points: DataFrame,
                  messages: DataFrame) -> DataFrame:
    """Recompute versions only for loans the new messages touch.

    Other loans keep their stored versions; a touched loan's versions are
    rebuilt from all its points, which places a late message by its date and
    splits or closes versions as needed.
    """
    touched = messages.where(F.col("loan_status").isNotNull()).select("loan_id").distinct()
    fresh = versions_from_points(points.join(touched, "loan_id", "left_semi"))
    if stored_history is None:
        return fresh
    kept = stored_history.join(touched, "loan_id", "left_anti")
    return kept.unionByName(fresh.select(*kept.columns))


def status_snapshot_drift(loans: DataFrame, current: DataFrame) -> DataFrame:
    """Loans whose feed status disagrees with the latest status of the change feed.

    Statuses compare trimmed and case-insensitively; NULL on one side only
    counts as a difference.
    """
    feed = loans.where(F.col("loan_id").isNotNull()).select(
        "loan_id", F.col("loan_status").alias("feed_status")).distinct()
    latest = current.select("loan_id", F.col("loan_status").alias("latest_status"),
                            F.col("as_of_date").alias("latest_as_of_date"))
    rows = feed.join(latest, "loan_id")
    same = normalized_status(F.col("feed_status")).eqNullSafe(
        normalized_status(F.col("latest_status")))
    return rows.where(~same).select("loan_id", "feed_status", "latest_status",
                                    "latest_as_of_date")


def monthly_delinquency_trend(loans: DataFrame, messages: DataFrame) -> DataFrame:
    """Late and charged-off share of loans per issue month at the end of each business month.

    A version counts in every month on whose last day it is valid.  Loans are
    first counted per issue month and span of business months, so the months
    are spread out over a table whose size is set by the calendar.
    """
    business = messages.select(F.trunc("as_of_date", "MM").alias("month")).distinct()
    latest = business.select(F.max("month")).scalar()
    versions = versions_from_points(status_points(messages)).select(
        "loan_id", F.trunc("valid_from", "MM").alias("first"),
        F.add_months(F.trunc("valid_to", "MM"), -1).alias("last"),
        F.when(is_charged_off(F.col("loan_status")), "charged off")
        .when(normalized_status(F.col("loan_status")).startswith("late"), "late")
        .otherwise("other").alias("state"))
    issued = loans.select("loan_id", issue_month(F.col("issue_date")).alias("issue_month")) \
        .where(F.col("issue_month").isNotNull()).distinct()
    spans = versions.where(F.col("last").isNull() | (F.col("first") <= F.col("last"))) \
        .join(issued, "loan_id").groupBy("issue_month", "first", "last", "state") \
        .agg(F.count(F.lit(1)).alias("n"))
    monthly = spans.withColumn("last", F.coalesce("last", latest)).select(
        "issue_month", "state", "n",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = monthly.join(business, "month").groupBy(
        "issue_month", issue_month(F.col("month")).alias("business_month")).agg(
        F.sum("n").alias("loans"),
        F.sum(F.when(F.col("state") == "late", F.col("n")).otherwise(0)).alias("late_loans"),
        F.sum(F.when(F.col("state") == "charged off", F.col("n")).otherwise(0))
        .alias("charged_off_loans"))
    return out.withColumn("delinquent_share", (F.col("late_loans") + F.col("charged_off_loans"))
                          / F.col("loans"))


# --- Per-day counts with a lateness cut-off -------------------------------------------


def daily_status_counts(messages: DataFrame, allowed_lateness_days: int = 7) -> DataFrame:
    """Messages per business day and status, split into accepted and dropped.

    A message dated d is dropped when some message dated d + lateness + 1 or
    later arrived strictly before it.  So one small table decides every
    message: for each calendar day, the first arrival of any message dated on
    or after that day (a running minimum from the latest day backwards).  It
    has one row per day of the feed's date span, a size set by the calendar,
    not by the number of messages, and is joined back on the shifted day.
    """
    once = messages.dropDuplicates(["update_id"])
    first_by_day = once.groupBy("as_of_date").agg(F.min("received_at").alias("first_arrival"))
    span = first_by_day.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("as_of_date"))
    later_days = Window.orderBy(F.col("as_of_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cutoff = calendar.join(first_by_day, "as_of_date", "left").select(
        F.date_sub(F.col("as_of_date"), allowed_lateness_days + 1).alias("as_of_date"),
        F.min("first_arrival").over(later_days).alias("first_late_arrival"))
    rows = once.join(cutoff, "as_of_date", "left")
    dropped = F.coalesce(F.col("first_late_arrival") < F.col("received_at"), F.lit(False))
    return rows.groupBy("as_of_date", "loan_status").agg(
        F.count_distinct(F.when(~dropped, F.col("update_id"))).alias("accepted_updates"),
        F.count_distinct(F.when(dropped, F.col("update_id"))).alias("dropped_updates"),
    )
