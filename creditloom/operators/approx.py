"""Approximate aggregates for dashboards, with stated error bounds.

Sketches keep each group's state small and mergeable, so the shuffle carries
one sketch per group and task instead of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_members_by_state(customers_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per state.

    A relative standard deviation of 1% puts a 5% error five deviations out.
    """
    return customers_raw.groupBy("state").agg(
        F.approx_count_distinct("mem_id", rsd=rsd).alias("approx_members"))


def approx_income_quantiles_by_grade(accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile income per grade from a quantile sketch.

    With ``accuracy`` a, the returned value's rank is within n / a of the
    exact rank, well inside one percent of the group.
    """
    q = F.percentile_approx("annual_income", [0.5, 0.9], accuracy)
    out = accounts.groupBy("grade").agg(
        F.count("annual_income").alias("income_rows"), q.alias("q"))
    return out.select("grade", "income_rows",
                      F.col("q")[0].cast("int").alias("income_p50"),
                      F.col("q")[1].cast("int").alias("income_p90"))


def heavy_hitter_investors(investors_raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Investors holding at least ``share`` of all investor lines.

    Per-investor counts are combined on the map side, so the hottest
    investor travels as one partial count per task.  The total is a scalar
    subquery, so the threshold is applied without a join or a driver round
    trip.  Counts are exact, which is inside any approximation bound.
    """
    lines = investors_raw.where(F.col("investor_id").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("investor_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= F.lit(share) * total).select(
        "investor_id", "approx_lines",
        (F.col("approx_lines") / total).alias("approx_share"))
