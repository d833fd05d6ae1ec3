"""Customer records over time: which details a borrower had, and from when to when.

The store only grows.  A delivery adds the records that differ from the
member's last one, each as a new version; the day on which a version ends is
the day on which the next one starts, so closing it rewrites nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.operators import dimensions as dims
from creditloom.sources.storage import append_record, read_record

RECORD = "delivery string, part string"
DETAILS = ("customer_key", "customer_id", "first_name", "last_name", "premium_status", "age",
           "state", "country")


@dataclass(frozen=True)
class CustomerHistory:
    """The versioned customer records stored under ``root``; deliveries are loaded in order of date."""

    spark: SparkSession
    root: str

    def load(self, delivery: str, customers: DataFrame, on: dt.date) -> bool:
        """Merge the raw customer feed of one delivery; False if it had been merged before.

        Rows without a member id are left out.  Of several different records
        of a member, the greatest in order of the columns counts.  What a load
        wrote before a stop is never read; starting it again completes it.
        """
        loaded = self._loaded()
        if delivery in loaded:
            return False
        record = F.struct(*(F.col(c) for c in DETAILS[1:]), "customer_key")
        new = (dims.dim_customer(customers).where(F.col("member_id").isNotNull())
               .groupBy("member_id").agg(F.max(record).alias("new")))
        last = self._versions(loaded)
        if last is not None:
            last = last.groupBy("member_id").agg(
                F.max("version").alias("last_version"), F.max_by(record, "version").alias("last"))
            new = new.join(last, "member_id", "left").where(~F.col("new").eqNullSafe(F.col("last")))
            version = F.coalesce("last_version", F.lit(0)) + 1
        else:
            version = F.lit(1)
        part = uuid.uuid4().hex
        (new.select("member_id", version.alias("version"), *(f"new.{c}" for c in DETAILS),
                    F.lit(on).alias("valid_from"))
         .write.mode("errorifexists").parquet(f"{self._base}/part={part}"))
        append_record(self.spark, f"{self._base}/_loaded", [(delivery, part)], RECORD)
        return True

    def read(self) -> DataFrame:
        """One row per member and version, with the days from and to which it holds."""
        versions = self._versions(self._loaded())
        if versions is None:
            raise LookupError(f"no delivery has been loaded under {self.root}")
        following = F.lead("valid_from").over(Window.partitionBy("member_id").orderBy("version"))
        return (versions.withColumn("valid_to", following)
                .withColumn("is_current", F.col("valid_to").isNull()))

    @property
    def _base(self) -> str:
        return f"{self.root.rstrip('/')}/customer_history"

    def _loaded(self) -> dict[str, str]:
        rows = read_record(self.spark, f"{self._base}/_loaded", RECORD)
        return {} if rows is None else {r.delivery: r.part for r in rows.collect()}

    def _versions(self, loaded: dict[str, str]) -> DataFrame | None:
        folders = [f"{self._base}/part={part}" for part in loaded.values()]
        return self.spark.read.parquet(*folders) if folders else None
