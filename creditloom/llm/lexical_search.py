"""Ranked search for a set of items over all documents, by masks of the terms that match.

One pass over the texts keeps, per document, its length and how often it holds
each term of the items.  Then, block by block, an item's documents are grouped
by the mask of terms they hold.  No document of a group can score more than
the best that each of its terms reaches anywhere in the block, so groups are
scored from the most promising one down, until no later one can matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.line_dedup import document_number
from creditloom.llm.tables import materialize

#: Bytes of a term: ASCII letters and digits, A-Z lower-cased, and all of UTF-8's other characters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = -2**63


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, in blocks of about ``block_bytes`` of text, one block at a time."""
    block, size = {}, 0
    rows = (items.groupBy("item_id").agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
            .orderBy("item_id"))
    for row in rows.toLocalIterator():
        block[row.item_id] = {term for text in row.texts for term in terms(bytes(text))}
        size += sum(map(len, row.texts))
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    if block:
        yield block


def matches(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with a term: number, all terms counted, and the terms of the vocabulary they hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = vocabulary.get, len(vocabulary) + 1
        for batch in batches:
            sizes, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = terms(text)
                sizes.append(len(words))
                own = [i for i in map(known, words) if i is not None]
                found.append(np.array(own, np.int64) + row * width)
            keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64),
                                     return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(sizes) + 1) * width).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % width).astype(np.int32)))
            times = pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), pa.array(sizes, pa.int64()), held, times],
                ["number", "size", "terms", "counts"]).filter(pa.array(np.array(sizes, int) > 0))

    return docs.select(document_number().alias("number"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(find, "number long, size long, terms array<int>, counts array<long>")


class Block:
    """Which documents of a block hold each term, and what the term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        self.numbers = batch.column("number").to_numpy()
        held, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        flat = held.flatten().to_numpy()
        owner = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
        norm = 10 + 90 * batch.column("size").to_numpy() * documents // length
        gains = weights[flat] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[owner]))
        order = np.argsort(flat, kind="stable")
        self.owners, self.gains = owner[order], gains[order]
        self.borders = np.searchsorted(flat[order], np.arange(len(weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.borders[term], self.borders[term + 1])
        return self.owners[span], self.gains[span]

    def score(self, members: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        scores = np.zeros(len(members), np.int64)
        for owners, gains in postings:
            at = np.minimum(np.searchsorted(owners, members), len(owners) - 1)
            scores += np.where(owners[at] == members, gains[at], 0)
        return scores

    def best(self, item: list[int], top: int, known: np.ndarray) -> np.ndarray:
        """``known`` rows of (-score, document) together with this block's, the ``top`` first."""
        postings = [p for p in map(self.postings, item) if len(p[0])]
        if not postings:
            return known
        masks = np.zeros((len(postings) // 64 + 1, len(self.numbers)), np.uint64)
        for bit, (owners, _) in enumerate(postings):
            masks[bit // 64, owners] |= np.uint64(1 << bit % 64)
        order = np.lexsort(masks)
        masks = masks[:, order]
        starts = np.flatnonzero(np.r_[True, (masks[:, 1:] != masks[:, :-1]).any(axis=0)])
        ends = np.r_[starts[1:], len(order)]
        bits = np.unpackbits(np.ascontiguousarray(masks[:, starts].T).view(np.uint8), axis=1,
                             bitorder="little")[:, :len(postings)]
        limits = bits @ np.array([gains.max() for _, gains in postings])
        ranked, at, step = np.argsort(-limits), 0, 4 * top
        while at < len(ranked):
            least = max(1, -known[top - 1, 0]) if len(known) >= top else 1
            groups = ranked[at:at + step]
            groups = groups[limits[groups] >= least]
            if not len(groups):
                break
            members = np.concatenate([order[starts[g]:ends[g]] for g in groups])
            scores = self.score(members, postings)
            rows = np.stack([-scores, self.numbers[members]], axis=1)[scores >= least]
            known = np.concatenate([known, rows])
            known = known[np.lexsort((known[:, 1], known[:, 0]))][:top]
            at, step = at + step, 2 * step
        return known


def search(docs: DataFrame, items: DataFrame, top: int = 10, item_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  Rare terms weigh more, repeated ones add less and less, and
    long documents need more of them.  Only scores above 0 count; equal ones
    go by doc_id, NULL first.  Rows that share an item_id are one item with
    the terms of all; items without a term, and documents without one, match
    nothing.  Repeated documents each take a rank.  No items or no documents
    give no rows.  Items are searched in blocks of ``item_bytes`` of text.
    """
    spark, results = docs.sparkSession, []
    for block in item_blocks(items, item_bytes):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        found = materialize(matches(docs, vocabulary))
        total = found.agg(F.count("size"), F.sum("size")).first()
        documents, length = total[0], total[1]
        if not documents:
            continue
        held = dict(found.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                            for i in range(len(vocabulary))], np.int64)
        queries = [[vocabulary[term] for term in own] for own in block.values()]

        def rank(batches: Iterator[pa.RecordBatch], weights=weights, queries=queries,
                 documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            best = [np.zeros((0, 2), np.int64)] * len(queries)
            for batch in batches:
                if batch.num_rows:
                    part = Block(batch, weights, documents, length)
                    best = [part.best(item, top, known) for item, known in zip(queries, best)]
            rows = np.concatenate(best) if best else np.zeros((0, 2), np.int64)
            item = np.repeat(np.arange(len(best), dtype=np.int32), [len(b) for b in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array(rows[:, 1]), pa.array(-rows[:, 0])],
                ["item", "number", "score"])

        order = Window.partitionBy("item").orderBy(F.desc("score"), "number")
        ranked = (found.mapInArrow(rank, "item int, number long, score long")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        id_type = items.schema["item_id"].dataType.simpleString()
        names = spark.createDataFrame(list(enumerate(block)), f"item int, item_id {id_type}")
        results.append(ranked.join(names, "item").select(
            "item_id", "rank", F.nullif("number", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    combined = results[0]
    for result in results[1:]:
        combined = combined.unionByName(result)
    return combined
