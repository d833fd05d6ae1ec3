"""Passages that occurred earlier in the corpus, found by hashes of fixed-length word windows.

Documents are dealt into blocks of consecutive doc_ids.  Each block hashes
every window of its texts (Rabin-Karp) and sends each distinct hash once, as
sorted gaps, to the task that is in charge of its range.  There, a hash that
an earlier block has as well is marked, and the marks go back as one bit per
hash.  So no passage, however frequent, has more rows than there are blocks,
and neither texts nor positions travel with the hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloom.llm.line_dedup import document_number

BASE = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of every ``length`` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    value = np.zeros(count, np.uint64)
    for offset in range(length):
        value *= BASE
        value += words[offset:offset + count]
    return value


class Block:
    """The texts of a block in order, as words, with the hashes of their windows."""

    def __init__(self, table: pa.Table, length: int):
        order = [("number", "ascending"), ("version", "ascending")]
        self.rows = table.sort_by(order)
        self.length = length
        self.words = [text.split() for text in self.rows.column("text").to_pylist()]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(self.sizes)
        hashes, known = np.empty(int(self.sizes.sum()), np.uint64), WordHashes()
        for words, end in zip(self.words, self.ends.tolist()):
            hashes[end - len(words):end] = np.fromiter(
                map(known.__getitem__, words), np.uint64, len(words))
        windows = window_hashes(hashes, length)
        last = np.repeat(self.ends, self.sizes)[:len(windows)]
        self.starts = np.flatnonzero(np.arange(len(windows)) + length <= last)
        self.distinct, self.first, self.which = np.unique(
            windows[self.starts], return_index=True, return_inverse=True)

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Which words lie in a window that occurs before; ``earlier`` tells so of other blocks."""
        again = earlier[self.which]
        again |= self.first[self.which] != np.arange(len(self.which))
        depth = np.zeros(int(self.sizes.sum()) + 1, np.int32)
        np.add.at(depth, self.starts[again], 1)
        np.add.at(depth, self.starts[again] + self.length, -1)
        return np.cumsum(depth)[:-1] > 0


def pack_sorted(values: np.ndarray) -> tuple[bytes, int]:
    """Sorted 64-bit numbers as gaps of the fewest bytes that all of them fit in."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    width = max(1, (int(gaps.max()).bit_length() + 7) // 8)
    return gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), width


def unpack_sorted(packed: bytes, width: int) -> np.ndarray:
    gaps = np.zeros((len(packed) // width, 8), np.uint8)
    gaps[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)


def _into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Deal documents into blocks of consecutive doc_ids and about ``block_bytes`` of text."""
    rows = docs.select(
        "doc_id", document_number().alias("number"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    cuts = [i / blocks for i in range(1, blocks)]
    borders = rows.agg(F.percentile_approx("number", cuts, 100 * blocks)).first()[0] if cuts else []
    bounds = np.array(borders or [], np.int64)

    @F.arrow_udf(T.LongType())
    def block_of(numbers: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, numbers.to_numpy(zero_copy_only=False)))

    return rows.withColumn("block", block_of("number")), blocks


def remove_repeated_passages(docs: DataFrame, window_words: int = 20,
                             block_bytes: int = 8 << 20) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one.  Returns doc_id, n_words, ``removed`` (maximal intervals of word
    positions, ends exclusive) and ``text`` (the words left, joined by
    spaces).  A NULL text has no words; a NULL doc_id comes first; rows that
    share a doc_id count one after the other, so of repeated rows one keeps
    its text.  Other columns are ignored.
    """
    blocked, ranges = _into_blocks(docs, block_bytes)
    share = (1 << 64) // ranges + 1

    def cut(values: np.ndarray) -> np.ndarray:
        borders = np.array([min(i * share, (1 << 64) - 1) for i in range(1, ranges)], np.uint64)
        return np.concatenate(([0], np.searchsorted(values, borders), [len(values)]))

    def send(table: pa.Table) -> pa.Table:
        block = Block(table, window_words)
        at = cut(block.distinct)
        rows = [(i, *pack_sorted(block.distinct[lo:hi]))
                for i, (lo, hi) in enumerate(zip(at[:-1], at[1:])) if hi > lo]
        number = table.column("block")[0].as_py()
        return pa.table({
            "part": pa.array([r[0] for r in rows], pa.int64()),
            "block": pa.array([number] * len(rows), pa.int64()),
            "hashes": pa.array([r[1] for r in rows], pa.binary()),
            "width": pa.array([r[2] for r in rows], pa.int64())})

    def mark(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sent = [unpack_sorted(packed, width) for packed, width in
                zip(table.column("hashes").to_pylist(), table.column("width").to_pylist())]
        every = np.concatenate(sent)
        order = np.argsort(every, kind="stable")
        earlier = np.zeros(len(every), bool)
        earlier[order[1:]] = every[order[1:]] == every[order[:-1]]
        ends = np.cumsum([len(x) for x in sent])
        marks = [np.packbits(earlier[end - len(x):end]).tobytes() for x, end in zip(sent, ends)]
        return pa.table({"block": table.column("block"), "part": table.column("part"),
                         "marks": pa.array(marks, pa.binary())})

    def clean(table: pa.Table, marked: pa.Table) -> pa.Table:
        block = Block(table, window_words)
        at, earlier = cut(block.distinct), np.zeros(len(block.distinct), bool)
        for part, marks in zip(marked.column("part").to_pylist(), marked.column("marks").to_pylist()):
            lo, hi = at[part], at[part + 1]
            earlier[lo:hi] = np.unpackbits(np.frombuffer(marks, np.uint8))[:hi - lo]
        gone, texts, spans = block.removed(earlier), [], []
        for words, end in zip(block.words, block.ends.tolist()):
            own = gone[end - len(words):end]
            if own.any():
                steps = np.flatnonzero(np.diff(own, prepend=False, append=False))
                spans.append([{"start": a, "end": b} for a, b in steps.reshape(-1, 2).tolist()])
                words = compress(words, (~own).tolist())
            else:
                spans.append([])
            texts.append(b" ".join(words))
        interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({
            "doc_id": block.rows.column("doc_id"), "n_words": pa.array(block.sizes),
            "removed": pa.array(spans, pa.list_(interval)),
            "text": pa.array(texts, pa.binary()).cast(pa.string())})

    marks = (
        blocked.groupBy("block").applyInArrow(
            send, "part long, block long, hashes binary, width long")
        .groupBy("part").applyInArrow(mark, "block long, part long, marks binary"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return blocked.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        clean, f"doc_id {id_type}, n_words long, removed array<struct<start: long, end: long>>, "
               "text string")
