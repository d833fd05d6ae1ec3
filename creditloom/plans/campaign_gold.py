"""Campaign gold tables kept up to date delivery by delivery.

A delivery adds joined rows to some groups of a gold table and leaves the
others alone.  For each group the store keeps plain sums beside the published
measures, so a refresh joins only what the delivery completes, adds it to the
sums of the groups it touches, and writes those groups.  Readers take the
latest state of each group.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.reports import CAMPAIGN_GRAIN, CAMPAIGN_MEASURES, MEASURES
from creditloom.operators.star import StoredStar, month_of, star_rows
from creditloom.plans.deliveries import FACT, NUMBER, DeliveryStore
from creditloom.sources.storage import append_record, read_record

RECORD = "number bigint, part string"

#: What is summed up over joined rows; sums of different deliveries add up.
SUMS: dict[str, Callable[[], Column]] = {
    "age": lambda: F.sum("age"),
    "aged": lambda: F.count("age"),
    "delinquency": lambda: F.sum("delinquency_2yrs"),
    "income": lambda: F.sum(F.col("annual_income") / 12),
    "debt": lambda: F.sum(F.col("installment").cast("double")),
    **{name: MEASURES[name] for name in ("premium", "rows", "late", "owners", "derogatory", "fees")},
}

#: Measures that are more than a sum, from the sums of a whole group.
FINISHED: dict[str, Callable[[], Column]] = {
    "average_age": lambda: F.round(F.try_divide("age", "aged"), 2),
    "delinquency": lambda: F.round(F.col("delinquency") / 24, 2),
    "income": lambda: F.round("income", 2),
    "debt": lambda: F.round("debt", 2),
}


@dataclass(frozen=True)
class CampaignTable:
    """A gold table: its groups, its measures with their names, and the tables it joins in turn."""

    name: str
    grain: tuple[str, ...]
    month: str
    measures: tuple[tuple[str, str], ...]
    sums: tuple[str, ...]
    joined: tuple[str, ...]


BORROWER_CAMPAIGN = CampaignTable(
    "borrower_campaign", CAMPAIGN_GRAIN, "year_month", CAMPAIGN_MEASURES, tuple(SUMS),
    ("fact", "loan_defaulter", "customer", "account"))
PREMIUM_CAMPAIGN = CampaignTable(
    "premium_campaign", ("state", "age_bracket", "month"), "month",
    (("premium", "total_premium_customers"), ("rows", "total_customers")), ("premium", "rows"),
    ("fact", "loan_defaulter", "customer"))


@dataclass(frozen=True)
class CampaignStore:
    """Both campaign tables over everything that a delivery store has loaded."""

    deliveries: DeliveryStore

    def refresh(self) -> None:
        """Add the deliveries that the tables lack, in the order in which they were loaded.

        Both tables take in a delivery together, with one entry in a record.
        After a stop before that entry, the delivery is simply added again.
        """
        loaded = sorted((number, part) for part, number in self.deliveries.loaded().values())
        done = self._parts()
        for number, part in loaded:
            if number not in done:
                earlier = [p for n, p in loaded if n < number]
                own = uuid.uuid4().hex
                for table in (BORROWER_CAMPAIGN, PREMIUM_CAMPAIGN):
                    groups = self._touched_groups(table, earlier, part, done)
                    (groups.withColumn(NUMBER, F.lit(number))
                     .write.mode("errorifexists").parquet(self._path(table, own)))
                append_record(self.deliveries.spark, self._record, [(number, own)], RECORD)
                done[number] = own

    def read(self, table: CampaignTable) -> DataFrame:
        """The gold table as of the latest refresh."""
        parts = self._parts()
        if not parts:
            raise LookupError(f"{table.name} has not been refreshed yet")
        return self._latest(table, parts).select(*table.grain, *(alias for _, alias in table.measures))

    @property
    def _record(self) -> str:
        return self.deliveries.path("gold", "_refreshed")

    def _path(self, table: CampaignTable, part: str) -> str:
        return self.deliveries.path("gold", f"{table.name}/part={part}")

    def _parts(self) -> dict[int, str]:
        rows = read_record(self.deliveries.spark, self._record, RECORD)
        return {} if rows is None else {r.number: r.part for r in rows.collect()}

    def _latest(self, table: CampaignTable, parts: dict[int, str]) -> DataFrame:
        stored = self.deliveries.spark.read.parquet(*(self._path(table, p) for p in parts.values()))
        state = [c for c in stored.columns if c not in (*table.grain, NUMBER)]
        return (stored.groupBy(*table.grain)
                .agg(F.max_by(F.struct(*state), NUMBER).alias("newest")).select(*table.grain, "newest.*"))

    def _touched_groups(self, table: CampaignTable, earlier: list[str], part: str,
                        done: dict[int, str]) -> DataFrame:
        added = (self._completed_rows(table, earlier, part)
                 .withColumn(table.month, month_of()).groupBy(*table.grain)
                 .agg(F.struct(*(SUMS[name]().alias(name) for name in table.sums)).alias("sums"))
                 .withColumn("touched", F.lit(True)))
        if done:
            before = self._latest(table, done).select(*table.grain, "sums", F.lit(False).alias("touched"))
            added = before.unionByName(added)
        totals = (added.groupBy(*table.grain)
                  .agg(F.bool_or("touched").alias("touched"),
                       *(F.sum(f"sums.{name}").alias(name) for name in table.sums))
                  .where("touched"))
        finished = [FINISHED.get(name, partial(F.col, name))().alias(alias)
                    for name, alias in table.measures]
        return totals.select(*table.grain, *finished, F.struct(*table.sums).alias("sums"))

    def _completed_rows(self, table: CampaignTable, earlier: list[str], part: str) -> DataFrame:
        """Joined rows that the delivery adds: those with at least one of its rows.

        Each such row has one table, in joining order, that is the first to
        hold a new row.  So one join per table finds them all, each once, and
        every join starts from the rows of the delivery.
        """
        def joined(first_new: int) -> DataFrame:
            def rows(place: int, name: str) -> DataFrame:
                parts = (earlier if place < first_new else
                         [part] if place == first_new else [*earlier, part])
                return self.deliveries.rows(FACT if name == "fact" else f"dim_{name}", parts)

            star = StoredStar({name: partial(rows, place, name)
                               for place, name in enumerate(table.joined)})
            return star_rows(star, defaulter=True, account="account" in table.joined, dated=True)

        return reduce(DataFrame.unionByName,
                      map(joined, range(len(table.joined) if earlier else 1)))
