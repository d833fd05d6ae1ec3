"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within ``max_bits`` of each other agree on some half of twice as
many blocks of bits, so each is filed under every choice of half the blocks.  Within a
file, a table of distances to reference fingerprints discards most pairs: by
the triangle inequality two fingerprints differ by at least the largest
difference of their distances to any reference.  What is left is compared bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.batches import whole_groups
from creditloom.llm.components import connected_components, local_stars
from creditloom.llm.tables import materialize, text_version

HASH_SEED = 42
#: Fewer blocks would make files of fingerprints that share too few bits.
LEAST_BLOCKS = 6
REFERENCES = np.random.default_rng(0).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    slices = zip(starts[:len(words) - span].tolist(), ends[span:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in slices),
                         np.uint64, len(words) - span)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text version and fingerprint as a (signed) long; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or b"", shingle_words)
                              for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(found.view(np.int64))],
                ["doc_id", "version", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text_version().alias("version"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(compute, f"doc_id {id_type}, version long, fingerprint long"))


def _block_masks(max_bits: int) -> list[int]:
    """One mask for each choice of half the blocks, as signed longs."""
    count = max(LEAST_BLOCKS, 2 * max_bits)
    edges = np.linspace(0, 64, count + 1).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, count // 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _tiled_files(distinct: DataFrame, tile_rows: int, max_bits: int = 3) -> DataFrame:
    """Fingerprints filed by masked value, files of one left out, large files in tiles.

    A file of more than ``tile_rows`` fingerprints is dealt into tiles, and
    every two tiles meet once, so no task gets more than two tiles at a time.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("mask"),
                               F.col("fingerprint").bitwiseAND(F.lit(m)).alias("file"))
                      for i, m in enumerate(_block_masks(max_bits))))
    filed = distinct.select("fingerprint", F.inline(masks))
    shared = (filed.groupBy("mask", "file").count().where("count > 1")
              .select("mask", "file", F.ceil(F.col("count") / tile_rows).alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    return (
        filed.join(shared, ["mask", "file"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("mask", "file", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"), "fingerprint"))


def linked_in_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Root of each fingerprint, joining those of one group within ``max_bits`` bits.

    Rows of a group are neighbours; every two of them are compared.
    """
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    parent, step = np.arange(len(prints)), 1
    left = np.arange(len(prints) - 1)
    while len(left := left[left + step < len(prints)]) and \
            len(left := left[group[left] == group[left + step]]):
        near = left[np.abs(distances[left] - distances[left + step]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        parent = local_stars(len(prints), near, near + step, parent)
        step += 1
    return parent


def _links(tiled: DataFrame, max_bits: int) -> DataFrame:
    """Links from each fingerprint to the first one of its cluster, tile pair by tile pair."""
    group = ["mask", "file", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, len(group)):
            new = (rows[1:, :len(group)] != rows[:-1, :len(group)]).any(axis=1)
            prints = np.ascontiguousarray(rows[:, -1])
            root = linked_in_groups(np.concatenate(([0], np.cumsum(new))),
                                    prints.view(np.uint64), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    return (tiled.select(*(F.col(c).cast("long") for c in group), "fingerprint")
            .repartition(*group).sortWithinPartitions(*group, "fingerprint")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    tile_rows: int = 2048) -> DataFrame:
    """Each document with its fingerprint and group.

    Returns doc_id, version, fingerprint, component_id, kept.  ``version``
    tells apart the texts of rows that share a doc_id or have none.
    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits; ``kept`` marks one row of each group.  Texts that are
    NULL or hold no word have fingerprint zero and link like any other.
    Repeated rows each give a row, of which one is kept.  A NULL doc_id takes
    part; its group is NULL only if no member has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words)
                         .withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    distinct = materialize(prints.groupBy("fingerprint").agg(first.alias("first")))
    links = _links(_tiled_files(distinct.select("fingerprint"), tile_rows, max_bits), max_bits)
    reached = connected_components(links)
    grouped = materialize(
        distinct.join(reached, distinct["fingerprint"] == reached["node"], "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    lowest = materialize(grouped.groupBy("component").agg(F.min("first").alias("lowest")))
    labels = materialize(grouped.join(lowest, "component").select("fingerprint", "lowest"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", "version", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("lowest.doc_id").alias("component_id"),
        (F.col("row") == F.col("lowest.row")).alias("kept"))
