"""Table storage: whole tables in folders of their own, and a record of which one is current.

Silver and gold tables are replaced as a whole on every load.  Each write goes
to a fresh folder, and only once it is complete does a small record name that
folder as the table's current version.  No folder is ever cleared or
overwritten, so a reader ends on the version it began with, several runs may
load the same tables at a time, and earlier versions stay readable.  Parquet
is the default format; any format Spark can write by path can be passed instead.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ROOT_CONF = "spark.creditloom.root"
ENV_CONF = "spark.creditloom.env"
#: Ends the names of columns that repeat a text column of the folder layout.
EXACT = "__exact"


class Version(NamedTuple):
    """One whole stored version of a table; the visible one with the highest number is current."""

    layer: str
    table: str
    folder: str
    number: int
    visible: bool
    loaded_from: str | None = None
    run: str | None = None


VERSION_SCHEMA = ("layer string, table string, folder string, number bigint, visible boolean, "
                  "loaded_from string, run string")


def append_record(spark: SparkSession, folder: str, rows: list[tuple], schema: str) -> None:
    """Add rows to a small record; they appear together, in one file, or not at all."""
    (spark.createDataFrame(rows, schema).coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/{uuid.uuid4().hex}"))


def read_record(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """All rows of a small record, or None before the first."""
    try:
        return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                .option("ignoreMissingFiles", "true").json(folder))
    except AnalysisException:
        return None


def exact_columns(schema: StructType, partition_by: tuple[str, ...] | list[str]
                  ) -> list[StructField]:
    """The columns that keep the exact text of a layout's text columns.

    A folder name cannot tell '' from NULL, so the files hold the value as well.
    """
    return [StructField(c + EXACT, StringType()) for c in partition_by
            if schema[c].dataType == StringType()]


@dataclass(frozen=True)
class TableStore:
    """Whole-table reads and writes under ``<root>/<env>/<layer>/<table>``.

    With ``run`` set, writes are staged: only stores of the same run see them,
    until ``publish_run`` makes all of them current at once.
    """

    root: str
    env: str = "prod"
    fmt: str = "parquet"
    run: str | None = None

    def path(self, layer: str, name: str) -> str:
        """The folder that holds all versions of a table."""
        return f"{self.root.rstrip('/')}/{self.env}/{layer}/{name}"

    # --- versions ----------------------------------------------------------------------

    @property
    def _record(self) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/_versions"

    def versions(self) -> list[Version]:
        """All versions of all tables, oldest first."""
        stored = read_record(self._spark(), self._record, VERSION_SCHEMA)
        rows = [] if stored is None else [Version(*row) for row in stored.collect()]
        return sorted(rows, key=lambda v: (v.number, v.folder))

    def current(self, versions: Iterable[Version] | None = None) -> dict[tuple[str, str], Version]:
        """The version of each table, by layer and name, that a reader gets now."""
        found = self.versions() if versions is None else versions
        newest = {(v.layer, v.table): v for v in found if v.visible}
        staged = {(v.layer, v.table): v for v in found if self.run and v.run == self.run}
        return newest | staged

    def folder(self, layer: str, name: str) -> str:
        """The folder of a table's current version; reads of it are never disturbed."""
        version = self.current().get((layer, name))
        if version is None:
            raise LookupError(f"{layer}.{name} has not been stored under {self.root}")
        return version.folder

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self.current()

    def _add(self, versions: list[Version], known: list[Version]) -> None:
        number = 1 + max((v.number for v in known), default=0)
        append_record(self._spark(), self._record,
                      [tuple(v._replace(number=number)) for v in versions], VERSION_SCHEMA)

    def publish_run(self, run: str) -> None:
        """Make what a run stored current, all its tables in one step.

        This is also the way back to an earlier run: its tables are named
        again, and nothing is read from or written to them.
        """
        known = self.versions()
        tables = {(v.layer, v.table): v for v in known if v.run == run}
        if not tables:
            raise LookupError(f"no table of run {run} is stored under {self.root}")
        self._add([v._replace(visible=True) for v in tables.values()], known)

    def staged(self, run: str) -> TableStore:
        """This store as seen by a run that publishes its tables only at its end."""
        return replace(self, run=run)

    # --- tables ------------------------------------------------------------------------

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] | list[str] = (),
        many_small_folders: bool = False,
        loaded_from: str | None = None,
        derived: dict[str, Column] | None = None,
    ) -> str:
        """Store a whole new version of a table, optionally laid out by ``partition_by``.

        Rows are shuffled on the layout columns first, so each value folder
        gets one file per writing task instead of one per input task.  Large
        tables use a rebalance, which lets adaptive execution split a folder
        that holds a hot value across several tasks.  Aggregated tables with
        many small folders (``many_small_folders``) are hash-partitioned into
        the session's shuffle partition count instead, because adaptive
        coalescing would otherwise write thousands of folders from one task.
        ``loaded_from`` is kept with the version, to tell later what it holds.
        ``derived`` says how columns follow from others, so that they are
        computed after that shuffle instead of moved by it.
        """
        folder = self.write(df, layer, name, partition_by, many_small_folders, derived)
        self.accept(layer, name, folder, loaded_from)
        return folder

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: tuple[str, ...] | list[str] = (),
              many_small_folders: bool = False,
              derived: dict[str, Column] | None = None) -> str:
        """Write a candidate version that nobody reads until it is accepted; returns its folder."""
        folder = f"{self.path(layer, name)}/{uuid.uuid4().hex}"
        cols = list(partition_by)
        out = df.withColumns({f.name: F.col(f.name.removesuffix(EXACT))
                              for f in exact_columns(df.schema, cols)})
        if cols and many_small_folders:
            n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartition(n, *cols)
        elif cols:
            derived = derived or {}
            out = (out.drop(*derived).hint("rebalance", *cols).withColumns(derived)
                   .select(*out.columns))
        writer = out.write.format(self.fmt).mode("errorifexists")
        if self.fmt == "parquet":
            # Surrogate keys are hex digits, which only a codec with entropy coding makes shorter.
            writer = writer.option("compression", "zstd")
        (writer.partitionBy(*cols) if cols else writer).save(folder)
        return folder

    def accept(self, layer: str, name: str, folder: str, loaded_from: str | None = None) -> None:
        """Make a complete candidate the table's current version."""
        self._add([Version(layer, name, folder, 0, self.run is None, loaded_from, self.run)],
                  self.versions())

    def read(
        self,
        layer: str,
        name: str,
        columns: list[str] | None = None,
        schema: StructType | None = None,
        merge_schema: bool = False,
        partition_by: tuple[str, ...] | list[str] | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        """Read a stored table; ``columns`` restores the declared column order.

        Partition columns come back last from a partitioned folder, and a
        ``yyyyMM`` folder value would be typed as a number unless the schema
        says otherwise, so callers pass the declared schema and order.  Those
        who know the layout pass it too: without it any text column may be
        part of it, which keeps filters on text from reaching the files.
        ``folder`` names a version; the default is the current one.
        """
        reader = self._spark().read.format(self.fmt)
        if schema is not None:
            layout = schema.names if partition_by is None else partition_by
            reader = reader.schema(StructType(schema.fields + exact_columns(schema, layout)))
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        df = reader.load(folder or self.folder(layer, name))
        exact = [c for c in df.columns if c.endswith(EXACT)]
        df = df.withColumns({
            c.removesuffix(EXACT): F.coalesce(c.removesuffix(EXACT), c) for c in exact}).drop(*exact)
        if columns is not None:
            df = df.select(*columns)
        return df

    @staticmethod
    def _spark() -> SparkSession:
        # A thread of its own has no active session until it runs a query; the session is the same.
        return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema
        return df
    except AnalysisException:
        return None


VERSION, SLOT = "version_id", "slot"


def write_version(df: DataFrame, path: str, version: int, fmt: str = "parquet") -> None:
    """Store a whole table state as ``version`` in slot ``version % 2`` of ``path``.

    Dynamic partition overwrite replaces only that slot and moves it into
    place once it is complete, so the other slot, holding the previous
    version, stays whole if the write stops half way.
    """
    (df.withColumn(VERSION, F.lit(version).cast("bigint"))
     .withColumn(SLOT, F.lit(version % 2))
     .write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SLOT).save(path))


def latest_version(spark: SparkSession, path: str, fmt: str = "parquet") -> int | None:
    """The newest stored version at ``path``, or None when nothing is stored."""
    stored = read_or_none(spark, path, fmt)
    return None if stored is None else stored.select(F.max(VERSION)).first()[0]


def read_version(spark: SparkSession, path: str, fmt: str = "parquet",
                 version: int | None = None, before: int | None = None) -> DataFrame | None:
    """One whole stored version: ``version``, or the newest one below ``before``, or the newest."""
    stored = read_or_none(spark, path, fmt)
    if stored is None:
        return None
    if version is None:
        candidates = stored if before is None else stored.where(F.col(VERSION) < before)
        version_col = candidates.select(F.max(VERSION)).scalar()
        picked = stored.where(F.col(VERSION) == version_col)
    else:
        picked = stored.where(F.col(VERSION) == version)
    return picked.drop(VERSION, SLOT)


def default_root(spark: SparkSession) -> str:
    """Storage root: ``spark.creditloom.root`` if set, else under the warehouse folder."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/creditloom"


def store_for_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> TableStore:
    """The table store that belongs to one landing folder of raw feeds.

    Tables built from different landing folders must not overwrite each other,
    so each folder gets its own namespace under the storage root.
    """
    clean = source_dir.rstrip("/")
    tag = clean.rsplit("/", 1)[-1] or "feeds"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    env = spark.conf.get(ENV_CONF, "prod")
    return TableStore(f"{default_root(spark)}/{tag}-{digest}", env=env, fmt=fmt)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; when the session has
    none, a folder under the storage root is set, which is shared storage
    wherever the warehouse is.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{default_root(spark)}/_checkpoints"
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session has no SparkContext; the server reads the setting itself.
        if not configured:
            spark.conf.set("spark.checkpoint.dir", target)
        return target
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
