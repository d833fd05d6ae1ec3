"""Layer loads: bronze to silver to gold for one environment.

Dimensions are written first, then the fact is built from the stored
dimensions, then the gold tables from the stored star.  Every table is
replaced as a whole, so rerunning any step, or the whole refresh after a
stop, ends in the same state.  Writing each layer to storage also cuts the
lineage: reports and gold plans start from stored files, not from the raw
feeds.

Each stored version records the feed files it was loaded from.  Reports
compare that with the feeds and load again just the tables that they read and
that are missing or out of date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.cleaning import key_source, surrogate_key
from creditloom.operators import dimensions as dims
from creditloom.operators import reports, scoring
from creditloom.operators.star import (
    FACT_SCHEMA,
    Star,
    StoredStar,
    join_fact_loan,
)
from creditloom.sources.feeds import feed_path, read_feed
from creditloom.sources.storage import EXACT, TableStore, Version, exact_columns

SILVER, GOLD = "silver", "gold"
FACT = "fact_loan"

# Gold tables: name, builder over the star, layout columns, ordering of the read-back.
GOLD_TABLES = (
    ("borrower_campaign", reports.borrower_campaign, ("year_month", "state"), "year_month"),
    ("loan_score", scoring.loan_score, (), None),
    ("premium_campaign", reports.premium_campaign, (), "month"),
)

Tables = dict[tuple[str, str], Version]


@dataclass(frozen=True)
class LayerLoader:
    """Loads one environment's tables from one landing folder of raw feeds.

    ``silver`` names the layer of the star tables; a star under other cleaning
    rules (``dimensions``) is kept in a layer of its own.
    """

    spark: SparkSession
    store: TableStore
    source_dir: str
    source_format: str = "parquet"
    at: dt.datetime | None = None
    dimensions: tuple[dims.DimensionSpec, ...] = dims.DIMENSIONS
    silver: str = SILVER

    # --- reading ---------------------------------------------------------------------

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, feed, self.source_format)

    def read(self, layer: str, name: str, like: DataFrame,
             partition_by: tuple[str, ...] = (), folder: str | None = None) -> DataFrame:
        """Read a stored table back with the schema and column order it was built with."""
        return self.store.read(layer, name, columns=like.columns, schema=like.schema,
                               partition_by=partition_by, folder=folder)

    # --- what stored tables were loaded from -------------------------------------------

    def feed_states(self, *feeds: str) -> dict[str, str]:
        """The present files of each feed in short: their number and a sum over path, time and size.

        Only file listings are read, never contents.
        """
        paths = {feed: feed_path(self.source_dir, feed, self.source_format) for feed in feeds}
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(list(paths.values())).select("path", "modificationTime", "length"))
        feed = F.coalesce(*(F.when(F.contains("path", F.lit(f"/{path.rsplit('/', 1)[-1]}")), name)
                            for name, path in paths.items()))
        mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
        # Listed files would make one task for each large file; a few tasks are enough for names.
        states = (files.coalesce(8).groupBy(feed.alias("feed"))
                  .agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(mark)).alias("state")))
        return dict.fromkeys(feeds, "empty") | {r.feed: r.state for r in states.collect()}

    # --- silver ----------------------------------------------------------------------

    def build_dimension(self, spec: dims.DimensionSpec) -> DataFrame:
        return dims.build_dimension(self.raw(spec.feed), spec, self.at)

    def load_dimension(self, spec: dims.DimensionSpec, state: str | None = None) -> DataFrame:
        """Store a new version of one dimension and return what reads back."""
        df = self.build_dimension(spec)
        state = state or self.feed_states(spec.feed)[spec.feed]
        folder = self.store.overwrite(df, self.silver, spec.table, spec.partition_by,
                                      loaded_from=state,
                                      derived={spec.key_name: surrogate_key(*spec.key)})
        return self.read(self.silver, spec.table, df, spec.partition_by, folder)

    def stored_dimension(self, spec: dims.DimensionSpec, tables: Tables | None = None) -> DataFrame:
        tables = self.store.current() if tables is None else tables
        return self.read(self.silver, spec.table, self.build_dimension(spec), spec.partition_by,
                         tables[self.silver, spec.table].folder)

    def clean_loans(self) -> DataFrame:
        return dims.clean_loans(self.raw("loan_details"), self.at)

    def load_fact(self, tables: Tables | None = None, loans: str | None = None) -> DataFrame:
        """Build the fact from the stored dimensions and store it as a new version."""
        tables = self.store.current() if tables is None else tables
        loans = loans or self.feed_states("loan_details")["loan_details"]
        # Ids compress well and hashes don't, so keys are hashed once the rows are where they stay.
        stored = {spec.table: self.stored_dimension(spec, tables)
                  .withColumn(spec.key_name, key_source(*spec.key)) for spec in self.dimensions}
        fact = join_fact_loan(
            self.clean_loans(), stored["dim_customer"], stored["dim_account"],
            stored["dim_investor_loan"], stored["dim_loan_defaulter"], stored["dim_payment"])
        # Files hold few months each, in order of dates, so that reports on some years skip the rest.
        fact = (fact.withColumn("issue_month", F.trunc("issue_date", "month"))
                .hint("rebalance", "issue_month").sortWithinPartitions("issue_date")
                .drop("issue_month")
                .withColumns({spec.key_name: F.sha2(spec.key_name, 256) for spec in self.dimensions}))
        folder = self.store.overwrite(fact, self.silver, FACT,
                                      loaded_from=self._fact_origin(tables, loans))
        return self._read_fact(folder)

    def _read_fact(self, folder: str) -> DataFrame:
        return self.store.read(self.silver, FACT, schema=FACT_SCHEMA, partition_by=(), folder=folder)

    def stored_star(self, tables: Tables | None = None) -> Star:
        """The star of one moment: all six tables are looked up at once."""
        tables = self.store.current() if tables is None else tables
        dimensions = {spec.table.removeprefix("dim_"): partial(self.stored_dimension, spec, tables)
                      for spec in self.dimensions}
        return StoredStar(dimensions | {
            "fact": partial(self._read_fact, tables[self.silver, FACT].folder)})

    def current_dimensions(self, *names: str) -> list[DataFrame]:
        """Stored dimensions, loaded first where they are missing or older than their feeds."""
        specs = [next(s for s in self.dimensions if s.table == name) for name in names]
        tables, _ = self._current_dimensions(specs)
        return [self.stored_dimension(spec, tables) for spec in specs]

    def current_star(self) -> Star:
        """The stored star, after loading the tables that are missing or older than their feeds."""
        tables, states = self._current_dimensions(self.dimensions, "loan_details")
        fact = tables.get((self.silver, FACT))
        if fact is None or fact.loaded_from != self._fact_origin(tables, states["loan_details"]):
            self.load_fact(tables, states["loan_details"])
            tables = tables | {(self.silver, FACT): self.store.current()[self.silver, FACT]}
        return self.stored_star(tables)

    def _current_dimensions(self, specs: Sequence[dims.DimensionSpec],
                            *more: str) -> tuple[Tables, dict[str, str]]:
        """The stored tables with these dimensions up to date, and the states of their feeds."""
        states = self.feed_states(*(spec.feed for spec in specs), *more)
        tables = self.store.current()

        def old(spec: dims.DimensionSpec) -> bool:
            version = tables.get((self.silver, spec.table))
            return version is None or version.loaded_from != states[spec.feed]

        for spec in specs:
            if old(spec):
                tables = self.store.current()  # another run may have loaded it by now
            if old(spec):
                self.load_dimension(spec, states[spec.feed])
                tables = self.store.current()
        return tables, states

    def _fact_origin(self, tables: Tables, loans: str) -> str:
        """What a fact is loaded from: the loan feed and the versions of the stored dimensions."""
        return " ".join([loans, *[tables[self.silver, spec.table].loaded_from or "unknown"
                                  for spec in self.dimensions]])

    # --- gold ------------------------------------------------------------------------

    def load_gold(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (),
                  order_by: str | None = None) -> DataFrame:
        folder = self.store.overwrite(df, GOLD, name, partition_by, many_small_folders=True)
        out = self.read(GOLD, name, df, partition_by, folder)
        return out.orderBy(F.col(order_by).asc_nulls_first()) if order_by else out

    # --- the daily refresh -----------------------------------------------------------

    def refresh(self, resume: bool = False) -> DataFrame:
        """Rebuild every silver and gold table; one row per table with its row count.

        Readers get the new tables all at once, when the last is complete.
        With ``resume``, tables already completed by an earlier attempt of the
        same run (same ``at``) are kept; the rest are rebuilt in order.
        """
        if self.at is None:
            raise ValueError("a refresh needs a fixed run timestamp")
        run = str(self.at)
        own = replace(self, store=self.store.staged(run))
        done = {(v.layer, v.table) for v in self.store.versions() if resume and v.run == run}
        for spec in self.dimensions:
            if (self.silver, spec.table) not in done:
                own.load_dimension(spec)
        if (self.silver, FACT) not in done:
            own.load_fact()
        star = own.stored_star()
        for name, builder, layout, _ in GOLD_TABLES:
            if (GOLD, name) not in done:
                own.load_gold(name, builder(star), layout)
        self.store.publish_run(run)
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """Rows that readers now get from each table of a refresh."""
        tables = self.store.current()
        names = [(self.silver, spec.table) for spec in self.dimensions]
        names += [(self.silver, FACT), *((GOLD, name) for name, *_ in GOLD_TABLES)]
        counts = [(name, self.spark.read.format(self.store.fmt).schema("no_column int")
                   .load(tables[layer, name].folder).count()) for layer, name in names]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_table(spark: SparkSession, name: str, folder: str, like: DataFrame,
                  partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Publish one stored version in the catalog under ``name``, replacing what had that name.

    ``name`` is a view over the version's files, replaced in one step, so its
    readers get either the old or the new version.  The types are those of
    ``like``: a folder value such as ``202001`` stays a text.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    exact = {f.name.removesuffix(EXACT): f.name for f in exact_columns(like.schema, partition_by)}
    columns = ", ".join(f"CAST({exact.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in like.schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {fmt}.`{folder}`")
    return spark.table(name)


def reload_with_new_columns(store: TableStore, layer: str, name: str, df: DataFrame,
                            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a silver table whose feed gained columns, and read it back merged.

    Readers that merge schemas see the added columns; readers that ask for
    the older schema keep working, because Parquet binds columns by name.
    """
    folder = store.overwrite(df, layer, name, partition_by)
    return store.read(layer, name, merge_schema=True, folder=folder)
