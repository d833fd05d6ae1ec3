"""Joins that keep all rows of one side, with rows that cannot match spread out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, key: str, right_key: str,
              spread_by: str, only: Column | None = None) -> DataFrame:
    """Left join on ``key`` = ``right_key`` whose NULL keys do not share one partition.

    All rows with a NULL key would be shuffled to one task.  A second equality
    key sends them apart by ``spread_by``; for all other rows it is 0 on both
    sides.  On the right it is computed from the key, since Spark would drop a
    constant from the shuffle.  ``only`` says which rows of the left may match
    at all; joins that differ in it alone share one shuffle of the left.
    """
    apart = F.when(F.col(key).isNull(), F.hash(spread_by)).otherwise(0)
    on = (F.col(key) == F.col(right_key)) & (apart == _zero(F.col(right_key)))
    return left.join(right, on if only is None else on & only, "left")


def _zero(key: Column) -> Column:
    return F.pmod(F.length(key), F.lit(1))
