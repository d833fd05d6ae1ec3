"""Near-duplicate vectors by cosine: a pigeonhole join over low-dimensional blocks.

Unit vectors are rotated onto the principal axes of the corpus and split into
blocks of axes.  The squared distance that a cosine allows is shared out over
the blocks in proportion to their variance; two vectors within the whole
distance are within the share of at least one block.  So a range join in every
block finds all candidates, and their cosines are then computed in double
precision.

Rows are laid out in tiles along the first axis.  Tiles that lie further apart
than the whole distance never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import connected_components, local_stars
from creditloom.llm.tables import materialize

#: Room for rounding when distances are compared in single precision.
SLACK = 1e-4
#: Rows of a tile that are compared with the other tile at a time.
STRIP = 512


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One row for each distinct usable vector: vec (doubles), copies, first."""
    vec = F.col("vec")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).alias("id"),
                           F.col(vector_column).cast("array<double>").alias("vec"))
            .where(vec.isNotNull() & finite & F.exists(vec, lambda x: x != 0))
            .groupBy("vec").agg(F.count("*").alias("copies"), F.min("id").alias("first")))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy()
    return flat.reshape(len(values), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(distinct: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotation onto the axes of largest variance, and the variances, largest first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros((dimensions + 1, dimensions))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("vec")))
                count += len(unit)
                total += np.vstack([unit.sum(axis=0), unit.T @ unit])
        yield pa.RecordBatch.from_arrays(
            [pa.array([0] * total.size), pa.array(np.arange(total.size)), pa.array(total.ravel()),
             pa.array([count] * total.size)], ["unused", "place", "value", "count"])

    sums = (distinct.select("vec")
            .mapInArrow(moments, "unused long, place long, value double, count long")
            .groupBy("place").agg(F.sum("value"), F.sum("count")).orderBy("place").collect())
    total = np.array([row[1] for row in sums]).reshape(dimensions + 1, dimensions)
    mean, square = total[0] / sums[0][2], total[1:] / sums[0][2]
    variances, axes = np.linalg.eigh(square - np.outer(mean, mean))
    return axes[:, ::-1], np.maximum(variances[::-1], 0)


def block_budgets(variances: np.ndarray, block: int, distance: float) -> list[tuple[slice, float]]:
    """Axes of each block, with its share of the squared ``distance``."""
    blocks = [slice(lo, min(lo + block, len(variances))) for lo in range(0, len(variances), block)]
    weights = np.array([variances[b].sum() for b in blocks]) + 1e-9
    return list(zip(blocks, (distance * weights / weights.sum()).tolist()))


def similar_pairs(left: np.ndarray, right: np.ndarray, budgets: list[tuple[slice, float]],
                  min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows of ``left`` and ``right`` (rotated unit vectors) that are similar.

    Squared distances within a block come from one matrix product over the
    block's axes, with the squared lengths as two more columns.
    """
    def extended(rows: np.ndarray, axes: slice, factor: float, swap: bool) -> np.ndarray:
        part = rows[:, axes]
        square, one = (part * part).sum(axis=1, keepdims=True), np.ones((len(rows), 1))
        ends = [one, square] if swap else [square, one]
        return np.hstack([factor * part, *ends]).astype(np.float32)

    across = [(extended(right, axes, -2, True).T.copy(), axes, np.float32(budget + SLACK))
              for axes, budget in budgets]
    for start in range(0, len(left), STRIP):
        strip = left[start:start + STRIP]
        near = np.zeros((len(strip), len(right)), bool)
        for other, axes, budget in across:
            near |= extended(strip, axes, 1, False) @ other <= budget
        i, j = np.nonzero(near)
        for lo in range(0, len(i), 1 << 16):
            a, b = i[lo:lo + (1 << 16)], j[lo:lo + (1 << 16)]
            similar = np.einsum("ij,ij->i", strip[a], right[b]) >= min_cosine
            yield a[similar] + start, b[similar]


def _met_tiles(distinct: DataFrame, rotation: np.ndarray, distance: float,
               tile_rows: int) -> DataFrame:
    """Each vector once for every tile pair it takes part in: low, high, own, id, copies, vec."""
    axis = rotation[:, 0]

    @F.arrow_udf("double")
    def along_first_axis(column: pa.Array) -> pa.Array:
        return pa.array(_unit(_matrix(column)) @ axis)

    placed = distinct.withColumn("at", along_first_axis("vec"))
    tiles = -(-distinct.count() // tile_rows)
    cuts = [i / tiles for i in range(1, tiles)]
    borders = placed.agg(F.percentile_approx("at", cuts, 100 * tiles)).first()[0] if cuts else []
    borders = np.array(borders or [], np.float64)
    lowest, highest = np.append(-np.inf, borders), np.append(borders, np.inf)
    reach = np.sqrt(distance) + SLACK
    met = [np.flatnonzero((lowest <= highest[t] + reach) & (highest >= lowest[t] - reach))
           for t in range(tiles)]

    @F.arrow_udf("array<struct<low: long, high: long, own: long>>")
    def tile_pairs(ids: pa.Array, places: pa.Array) -> pa.Array:
        places = places.to_numpy()
        first = np.searchsorted(borders, places, "left")
        # Equal places may fill several tiles; such rows are dealt over them.
        spread = np.searchsorted(borders, places, "right") - first
        own = first + ids.to_numpy() % (spread + 1)
        return pa.array([[{"low": min(t, o), "high": max(t, o), "own": t} for o in met[t].tolist()]
                         for t in own.tolist()])

    return placed.select("id", "copies", "vec", F.inline(tile_pairs("id", "at")))


def _links(distinct: DataFrame, dimensions: int, min_cosine: float, block_dimensions: int,
           tile_rows: int) -> DataFrame:
    """Links among vectors of one length: id, links, and the first of its cluster as root."""
    rotation, variances = principal_axes(distinct, dimensions)
    distance = 2 - 2 * min_cosine
    budgets = block_budgets(variances, block_dimensions, distance)

    def link(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        own = table.column("own").to_numpy()
        order = np.argsort(own, kind="stable")
        split = np.searchsorted(own[order], high) if low != high else len(order)
        ids, copies = (table.column(c).to_numpy()[order] for c in ("id", "copies"))
        unit = _unit(_matrix(table.column("vec")))[order] @ rotation
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        left, right, shift = (unit, unit, 0) if low == high else (unit[:split], unit[split:], split)
        for a, b in similar_pairs(left, right, budgets, min_cosine):
            b = b + shift
            if low == high:
                a, b = a[a != b], b[a != b]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            if low != high:
                links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            parent = local_stars(len(ids), a, b, parent)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "root": ids[parent[found]]})

    met = _met_tiles(distinct, rotation, distance, tile_rows)
    return met.groupBy("low", "high").applyInArrow(link, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding", min_cosine: float = 0.9,
                           block_dimensions: int = 16, tile_rows: int = 4096) -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``.

    Returns for each row its id, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable, itself included) and ``kept``
    (whether that is its own).  Vectors that are NULL, zero, or hold a NULL or
    non-finite component link with nothing.  Vectors are compared with those of
    their own length.  Repeated rows link with each other.
    """
    key = F.col(vector_column).cast("array<double>")
    distinct = _usable(vectors, id_column, vector_column)
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()))
    rows = vectors.select(F.col(id_column).alias("own_id"), key.alias("vec"))
    lengths = [r.n for r in distinct.select(F.size("vec").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return rows.select(F.col("own_id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("own_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = materialize(reduce(DataFrame.union, (
        _links(distinct.where(F.size("vec") == n), n, min_cosine, block_dimensions, tile_rows)
        for n in lengths)))
    reached = connected_components(linked.select("id", "root"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = materialize(
        distinct.join(counts, "id", "left")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select("vec", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component")))
    lowest = classes.groupBy("component").agg(F.min("first").alias("lowest"))
    labels = classes.join(lowest, "component").select("vec", "links", "lowest")
    component = F.coalesce("lowest", "own_id")
    return rows.join(labels, "vec", "left").select(
        F.col("own_id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("own_id")).alias("kept"))
