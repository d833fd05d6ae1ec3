"""Loading feeds delivery by delivery, without touching what is already stored.

Every table is a set of parts, one for each delivery, and a small record names
the parts that count.  A delivery adds one part to the five dimensions, to the
cleaned loans and to the fact, and its single record makes all of them visible
together.  A load that stops before that leaves parts that nobody reads, and
is simply started again.

The fact part holds just the combinations of a loan and its dimension rows
that the delivery completes: those whose latest row came with it.  A loan that
lacks a match waits among the stored loans until a later delivery brings it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.functions.cleaning import key_source
from creditloom.operators import dimensions as dims
from creditloom.operators.star import FACT_COLUMNS, FACT_SCHEMA, build_fact_loan
from creditloom.sources.storage import append_record, read_record

RECORD = "delivery string, part string, number bigint"
LOANS, FACT = "clean_loans", "fact_loan"
NUMBER = "delivery_number"


@dataclass(frozen=True)
class DeliveryStore:
    """Dimensions and fact of one environment, grown by one delivery after the other.

    Deliveries are loaded one at a time; each may hold any rows of any feed.
    """

    spark: SparkSession
    root: str
    env: str = "prod"

    @property
    def _base(self) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/deliveries"

    def loaded(self) -> dict[str, tuple[str, int]]:
        """The part and number of each loaded delivery."""
        rows = read_record(self.spark, f"{self._base}/_loaded", RECORD)
        return {} if rows is None else {r.delivery: (r.part, r.number) for r in rows.collect()}

    def load(self, delivery: str, feeds: Mapping[str, DataFrame], at: dt.datetime) -> bool:
        """Add the raw feed rows of one delivery; False if it had been loaded before."""
        before = self.loaded()
        if delivery in before:
            return False
        part, number = uuid.uuid4().hex, 1 + max((n for _, n in before.values()), default=0)
        parts = [p for p, _ in before.values()] + [part]
        tables = {spec.table: dims.build_dimension(feeds[spec.feed], spec, at)
                  for spec in dims.DIMENSIONS}
        tables[LOANS] = dims.clean_loans(feeds["loan_details"], at)
        tables = {name: rows.withColumn(NUMBER, F.lit(number)) for name, rows in tables.items()}
        for name, rows in tables.items():
            self._write(rows, name, part)
        stored = {name: self._read(name, rows.schema, parts) for name, rows in tables.items()}
        self._write(completed_facts(stored, number), FACT, part)
        append_record(self.spark, f"{self._base}/_loaded", [(delivery, part, number)], RECORD)
        return True

    def fact(self) -> DataFrame:
        """The loan fact over all deliveries loaded so far."""
        return self._read(FACT, FACT_SCHEMA, [part for part, _ in self.loaded().values()])

    def dimension(self, spec: dims.DimensionSpec, like: DataFrame) -> DataFrame:
        """A dimension over all deliveries; ``like`` has its columns."""
        return self._read(spec.table, like.schema, [part for part, _ in self.loaded().values()])

    def rows(self, name: str, parts: list[str]) -> DataFrame:
        """The rows of a table that came with the deliveries of some parts."""
        return self.spark.read.parquet(*(f"{self._base}/{name}/part={part}" for part in parts))

    def path(self, layer: str, name: str) -> str:
        """Where tables made from the deliveries are kept."""
        return f"{self._base}/{layer}/{name}"

    def _write(self, df: DataFrame, name: str, part: str) -> None:
        # Surrogate keys are hex digits, which only a codec with entropy coding makes shorter.
        df.write.mode("errorifexists").parquet(f"{self._base}/{name}/part={part}", compression="zstd")

    def _read(self, name: str, schema: StructType, parts: list[str]) -> DataFrame:
        with_part = StructType([*schema.fields, StructField("part", StringType())])
        return (self.spark.read.schema(with_part).parquet(f"{self._base}/{name}")
                .where(F.col("part").isin(parts)).select(*schema.names))


def completed_facts(tables: dict[str, DataFrame], number: int) -> DataFrame:
    """Fact rows of which at least one source row came with delivery ``number``.

    Only loans that share a loan or member id with a row of the delivery can
    be among them, so the joins start from those.  Keys travel together with
    the delivery of their row; the latest one tells when a combination became
    complete, which keeps equal rows of different deliveries apart.  Ids compress
    well and hashes don't, so keys are hashed only after the last join.
    """
    new = {name: rows.where(F.col(NUMBER) == number) for name, rows in tables.items()}
    by_loan = [new[name].select("loan_id") for name in (
        LOANS, "dim_account", "dim_investor_loan", "dim_loan_defaulter", "dim_payment")]
    loan_ids = by_loan[0]
    for ids in by_loan[1:]:
        loan_ids = loan_ids.union(ids)
    members = new["dim_customer"].select("member_id")
    touched = tables[LOANS].join(loan_ids, "loan_id", "left_semi").union(
        tables[LOANS].join(loan_ids, "loan_id", "left_anti").join(members, "member_id", "left_semi")
        .select(*tables[LOANS].columns))

    keys = {spec.table: spec.key_name for spec in dims.DIMENSIONS}

    def dated(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn(column, F.struct(F.col(column).alias("value"), F.col(NUMBER)))

    sources = {spec.table: tables[spec.table].withColumn(spec.key_name, key_source(*spec.key))
               for spec in dims.DIMENSIONS}
    found = build_fact_loan(dated(touched, "loan_amount"), *(
        dated(sources[name], keys[name]) for name in (
            "dim_customer", "dim_account", "dim_investor_loan", "dim_loan_defaulter", "dim_payment")))
    carried = ["loan_amount", *keys.values()]
    latest = F.greatest(*(F.col(f"{column}.{NUMBER}") for column in carried))
    completed = found.where(latest == number).withColumns(
        {column: F.col(f"{column}.value") for column in carried})
    return completed.withColumns({key: F.sha2(key, 256) for key in keys.values()}).select(*FACT_COLUMNS)
