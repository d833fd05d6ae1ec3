"""Duplicate lines across documents, found in hashes that are sorted over the whole cluster.

Line hashes are range-partitioned by hash, document and position, so a line
that a third of all documents share is spread over many partitions and still
lies in order.  Hashes that reach the end of a partition are counted over all
partitions first; then every partition streams through its hashes and decides
on its own.  What comes back is a compressed bitmap per document, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloom.llm.batches import whole_groups
from creditloom.llm.tables import SPACES, materialize, shuffle_width, text_version

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def document_number() -> Column:
    """``doc_id`` with NULL as the smallest number."""
    return F.coalesce("doc_id", F.lit(-2**63)).cast("long")


def sorted_line_hashes(docs: DataFrame) -> DataFrame:
    """One row for each line that has a key, in order of hash, document and position.

    128 bits of hash stand for the key.  Rows that share doc_id and text are
    one document; a NULL doc_id counts as the smallest.
    """
    lines = (
        docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("n", "line"))
        .withColumn("line", line_key(F.col("line"))).where("line != ''")
        .select(F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"),
                document_number().alias("id"), "version",
                F.col("n").cast("long").alias("position")))
    width = shuffle_width(docs.sparkSession)
    return materialize(
        lines.repartitionByRange(width, *lines.columns).sortWithinPartitions(*lines.columns))


def _border_hashes(lines: DataFrame) -> dict[tuple, tuple]:
    """Documents and first line of every hash that ends a partition, over all partitions.

    Only such a hash can go on in the next partition.  There are at most as
    many as there are partitions.
    """

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = None
        for batch in batches:
            end = batch.slice(batch.num_rows - 1) if batch.num_rows else end
        if end is not None:
            yield end.select(["hash_a", "hash_b"])

    borders = lines.mapInArrow(last, "hash_a long, hash_b long").distinct()
    line = F.struct("id", "version", "position")
    return {
        (row.hash_a, row.hash_b): (row.documents, tuple(row.first))
        for row in lines.join(F.broadcast(borders), ["hash_a", "hash_b"])
        .groupBy("hash_a", "hash_b", "id", "version").agg(F.min(line).alias("first"))
        .groupBy("hash_a", "hash_b")
        .agg(F.count("*").alias("documents"), F.min("first").alias("first")).collect()}


def repeated(rows: np.ndarray, borders: dict[tuple, tuple], min_documents: int,
             keep_first: bool) -> np.ndarray:
    """Which of the sorted rows (whole groups of a hash) are to be dropped."""
    new_hash = np.ones(len(rows), bool)
    new_hash[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    new_document = new_hash.copy()
    new_document[1:] |= (rows[1:, 2:4] != rows[:-1, 2:4]).any(axis=1)
    starts = np.flatnonzero(new_hash)
    documents = np.add.reduceat(new_document.astype(np.int64), starts)
    first_here = np.ones(len(starts), bool)
    for group in {0, len(starts) - 1}:
        if known := borders.get(tuple(rows[starts[group], :2].tolist())):
            documents[group] = known[0]
            first_here[group] = known[1] == tuple(rows[starts[group], 2:].tolist())
    drop = (documents >= min_documents)[np.cumsum(new_hash) - 1]
    if keep_first:
        drop[starts[first_here]] = False
    return drop


def line_bitmaps(docs: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Compressed bitmaps of the lines to drop: id, version, dropped.

    Only documents that lose lines have one.  ``docs`` has doc_id, text and
    version.
    """
    lines = sorted_line_hashes(docs)
    borders = _border_hashes(lines)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2):
            found = rows[repeated(rows, borders, min_documents, keep_first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in found[:, 2:].T], ["id", "version", "position"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for positions in batch.column("positions"):
                at = positions.values.to_numpy()
                bits = np.zeros(at.max() + 1, bool)
                bits[at] = True
                bitmaps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(bitmaps, pa.binary())],
                ["id", "version", "dropped"])

    dropped = lines.mapInArrow(stream, "id long, version long, position long")
    return (dropped.groupBy("id", "version").agg(F.collect_list("position").alias("positions"))
            .mapInArrow(pack, "id long, version long, dropped binary"))


CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                        T.StructField("n_dropped", T.LongType())])


@F.arrow_udf(CLEANED)
def without_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The texts without the lines set in their bitmaps, and how many lines there were and went."""
    kept_texts, counts = [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = kept = text.split("\n")
        if bitmap:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
            kept = [line for line, gone in zip(lines, bits.tolist()) if not gone]
            kept += lines[len(bits):]
        kept_texts.append("\n".join(kept))
        counts.append((len(lines), len(lines) - len(kept)))
    numbers = np.array(counts, np.int64).reshape(-1, 2).T
    return pa.StructArray.from_arrays(
        [pa.array(kept_texts, pa.string()), *map(pa.array, numbers)], CLEANED.names)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10,
                        keep_first: bool = False) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents share.

    Returns the columns of ``docs`` with ``text`` cleaned, and ``n_lines`` and
    ``n_dropped``.  With ``keep_first`` the first document (by doc_id) keeps
    the first such line.  Lines are equal when they differ only in A-Z case
    and white space at their ends; lines without other characters always stay.
    A NULL text counts as one empty line.  Repeated rows are one document and
    are all cleaned alike.
    """
    counts = ["n_lines", "n_dropped"]
    names = [name for name in docs.columns if name not in counts]
    rows = (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .select(F.struct(*(n for n in names if n != "text")).alias("row"), "doc_id", "text",
                    text_version().alias("version")))
    bitmaps = line_bitmaps(rows, min_documents, keep_first)
    cleaned = (
        rows.withColumn("id", document_number())
        .join(bitmaps, ["id", "version"], "left")
        .select("row", without_lines("text", "dropped").alias("clean")))
    return cleaned.select(*(F.col(f"clean.{n}" if n == "text" else f"row.{n}") for n in names),
                          *(f"clean.{n}" for n in counts))
