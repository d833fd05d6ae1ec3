"""Byte strings of a fixed length that also start in an earlier document.

Equal strings have to meet, wherever they are.  So every string is filed under
its anchor: the 16 bytes in it whose hash is lowest.  Neighbouring strings
mostly have one anchor and travel together, as one segment of text.  Anchors
that only one document has are dropped first, and a block of documents sends
equal segments once, so neither ordinary text nor a passage that a third of
all documents share piles up anywhere.  Where segments meet, one suffix array
is built of all strings in them, and each run of equal strings in it tells the
first document that has them.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.line_dedup import document_number
from creditloom.llm.substring_dedup import pack_sorted, unpack_sorted
from creditloom.llm.suffix_merge import END, Shard, common_strings
from creditloom.llm.tables import shuffle_width

ANCHOR = 16
SLICE = 1 << 16
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
#: Segment text that shares a suffix array.
MERGED_BYTES = 1 << 20


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """Mixed 64-bit hash of the 16 bytes at each position."""
    count = max(0, len(text) - ANCHOR + 1)
    eights = np.empty(count + 8, np.uint64)
    for offset in range(8):
        part = text[offset:offset + (len(text) - offset) // 8 * 8].view(np.uint64)
        own = eights[offset::8]
        own[:] = part[:len(own)]
    value = (eights[:count] ^ MIX[0]) * MIX[1] + eights[8:8 + count] * MIX[2]
    value ^= value >> np.uint64(32)
    value *= MIX[0]
    value ^= value >> np.uint64(29)
    return value


def anchors(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each position, where the lowest of the ``reach`` hashes from there on lies (the first such)."""
    places, out = np.uint64(2 * SLICE - 1), []
    for start in range(0, len(hashes) - reach + 1, SLICE):
        low = hashes[start:start + SLICE + reach - 1] & ~places
        low |= np.arange(len(low), dtype=np.uint64)
        span = 1
        while 2 * span <= reach:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if reach > span:
            low = np.minimum(low[:span - reach], low[reach - span:])
        out.append((low & places).astype(np.int64) + start)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


class Block:
    """The texts of a block in order of doc_id, cut into segments of one anchor each."""

    def __init__(self, table: pa.Table, length: int, bits: int):
        self.rows = table.sort_by([("number", "ascending"), ("version", "ascending")])
        texts = self.rows.column("text").to_pylist()
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        size, reach = int(self.ends[-1]), length - ANCHOR + 1
        padding = bytes([END]) * (length + reach + 16)
        self.text = np.frombuffer(b"".join([*texts, padding]), np.uint8)
        hashes = anchor_hashes(self.text)
        anchor = anchors(hashes, reach)[:size]
        whole = np.ones(size + 1, bool)
        for end, own in zip(self.ends.tolist(), texts):
            whole[max(end - length + 1, end - len(own)):end] = False
        whole[size] = False
        new = np.r_[True, anchor[1:] != anchor[:-1]] | ~np.r_[False, whole[:size - 1]][:size]
        self.starts = np.flatnonzero(new & whole[:size])
        # A segment ends where the next one starts or where no whole string starts any more.
        stops = np.flatnonzero(np.r_[new, True] | ~whole)
        self.counts = stops[np.searchsorted(stops, self.starts, side="right")] - self.starts
        self.sizes = self.counts + length - 1
        # The lowest hashes are all small, so they are mixed again to spread over the ranges.
        lowest = hashes[anchor[self.starts]] * MIX[1]
        self.keys = ((lowest ^ lowest >> np.uint64(32)) * MIX[2]) >> np.uint64(64 - bits)
        self.owner = np.searchsorted(self.ends, self.starts, side="right")
        self.numbers = self.rows.column("number").to_numpy()[self.owner]
        self.width = -(-(length + reach - 1) // 8) * 8

    @cached_property
    def first(self) -> np.ndarray:
        """For each segment, the first one of the block with the same text."""
        cells = padded(self.text, self.starts, self.sizes, self.width)
        order, new = equal_rows(cells)
        lead = order[new]
        first = np.empty(len(order), np.int64)
        first[order] = lead[np.cumsum(new) - 1]
        return first


def padded(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` bytes for each segment, filled up with ``END``."""
    cells = np.lib.stride_tricks.sliding_window_view(text, width)[starts]
    cells[np.arange(width) >= sizes[:, None]] = END
    return cells


def equal_rows(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that has equal rows together, the first one first, and where each new row begins."""
    hashes = np.zeros(len(cells), np.uint64)
    for column in cells.view(np.uint64).T:
        hashes = (hashes ^ column) * MIX[1]
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes, kind="stable")
    ordered = cells[order]
    return order, np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)][:len(order)]


def first_documents(cells: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, length: int
                    ) -> np.ndarray:
    """For each row and each string in it, the lowest document number that has the string."""
    reach = cells.shape[1] - length + 1
    strings = np.arange(reach) <= (sizes - length)[:, None]
    row, offset = np.nonzero(strings)
    shard = Shard(cells.ravel(), length, row * cells.shape[1] + offset)
    groups = common_strings([shard], length)[0]
    lowest = np.full(int(groups.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, groups, numbers[row])
    first = np.full(strings.shape, np.iinfo(np.int64).max)
    first[strings] = lowest[groups]
    return first


def remove_repeated_strings(docs: DataFrame, length: int = 50, block_bytes: int = 2 << 20) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that a smaller doc_id has as well.

    Returns doc_id, n_bytes, ``removed`` (maximal intervals of byte positions,
    ends exclusive) and ``kept`` (the bytes left, which need not be whole
    characters).  Strings never cross documents and are judged on the texts as
    given.  A NULL text is empty; a NULL doc_id is smaller than any other; rows
    of one doc_id take nothing from each other.  Other columns are ignored.
    ``length`` is from 24 to 79.
    """
    if not 24 <= length <= 79:
        raise ValueError("length must be from 24 to 79")
    rows = docs.select("doc_id", document_number().alias("number"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).withColumn("version", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    ranges = max(shuffle_width(docs.sparkSession), 1 + size // (32 << 20))
    bits = max(16, size.bit_length() + 4)
    share = (1 << bits) // ranges + 1
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "version"), F.lit(blocks)))

    def cut(keys: np.ndarray) -> list[tuple[int, int, int]]:
        """The slices of sorted keys that belong to each range."""
        at = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(share)).tolist()
        return [(part, lo, hi) for part, (lo, hi) in enumerate(zip(at[:-1], at[1:])) if hi > lo]

    def list_anchors(table: pa.Table) -> pa.Table:
        block = Block(table, length, bits)
        pairs = np.unique(np.stack([block.keys, block.owner.astype(np.uint64)]), axis=1)[0] \
            if len(block.keys) else block.keys
        keys, owners = np.unique(pairs, return_counts=True)
        out = []
        for part, lo, hi in cut(keys):
            shared = np.flatnonzero(owners[lo:hi] > 1).astype(np.uint64)
            out.append((part, *pack_sorted(keys[lo:hi]), *(pack_sorted(shared) if len(shared) else (b"", 1))))
        return _table(out, table.column("block")[0].as_py(),
                      ["part", "keys", "width", "shared", "shared_width"])

    def find_shared(table: pa.Table) -> pa.Table:
        sent = [unpack_sorted(*row) for row in _columns(table, "keys", "width")]
        every = np.sort(np.concatenate(sent + [
            keys[unpack_sorted(*row).astype(np.int64)]
            for keys, row in zip(sent, _columns(table, "shared", "shared_width")) if row[0]]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        out = []
        for block, keys in zip(table.column("block").to_pylist(), sent):
            found = np.intersect1d(keys, twice, assume_unique=True)
            if len(found):
                out.append((block, *pack_sorted(found)))
        return _table(out, None, ["block", "keys", "width"])

    def send_segments(table: pa.Table, shared: pa.Table) -> pa.Table:
        known = [unpack_sorted(*row) for row in _columns(shared, "keys", "width")]
        if not table.num_rows or not known:
            return _table([], 0, ["part", "text", "sizes", "starts", "numbers", "keys", "width"])
        block = Block(table, length, bits)
        chosen = np.flatnonzero((block.first == np.arange(len(block.first)))
                                & np.isin(block.keys, np.concatenate(known)))
        chosen = chosen[np.argsort(block.keys[chosen], kind="stable")]
        keys, out = block.keys[chosen], []
        for part, lo, hi in cut(keys):
            own = chosen[lo:hi]
            cells = padded(block.text, block.starts[own], block.sizes[own], block.width)
            text = cells[np.arange(block.width) < block.sizes[own][:, None]]
            out.append((part, text.tobytes(), block.sizes[own].astype(np.uint8).tobytes(),
                        block.starts[own].tobytes(), block.numbers[own].tobytes(),
                        *pack_sorted(keys[lo:hi])))
        return _table(out, table.column("block")[0].as_py(),
                      ["part", "text", "sizes", "starts", "numbers", "keys", "width"])

    def merge(table: pa.Table) -> pa.Table:
        def whole(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        sizes, numbers, starts = whole("sizes", np.uint8).astype(np.int64), whole("numbers", np.int64), \
            whole("starts", np.int64)
        keys = np.concatenate([unpack_sorted(*row) for row in _columns(table, "keys", "width")])
        width = -(-(2 * length - ANCHOR) // 8) * 8
        text = np.concatenate([whole("text", np.uint8), np.full(width, END, np.uint8)])
        begins = np.cumsum(sizes) - sizes
        marks = np.zeros(len(sizes), np.uint64)
        order = np.argsort(keys, kind="stable")
        border = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        step = max(1, MERGED_BYTES // width)
        cuts = np.unique(border[np.searchsorted(border, np.arange(0, len(order), step))
                                .clip(max=len(border) - 1)])
        for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
            own = order[lo:hi]
            own = own[np.argsort(numbers[own], kind="stable")]
            cells = padded(text, begins[own], sizes[own], width)
            equal, new = equal_rows(cells)
            lead = equal[new]
            first = first_documents(cells[lead], sizes[own][lead], numbers[own][lead], length)
            earlier = first[np.cumsum(new) - 1] < numbers[own][equal][:, None]
            packed = np.packbits(earlier, axis=1, bitorder="little")
            masks = np.zeros((len(own), 8), np.uint8)
            masks[:, :packed.shape[1]] = packed[:, :8]
            marks[own[equal]] = masks.view(np.uint64).ravel()
        ends = np.cumsum([len(s) for s in table.column("sizes").to_pylist()])
        out = []
        for block, lo, hi in zip(table.column("block").to_pylist(), np.r_[0, ends[:-1]], ends):
            found = lo + np.flatnonzero(marks[lo:hi])
            if len(found):
                out.append((block, starts[found].tobytes(), marks[found].tobytes()))
        return _table(out, None, ["block", "starts", "marks"])

    def clean(table: pa.Table, marked: pa.Table) -> pa.Table:
        block = Block(table, length, bits)
        marks = np.zeros(len(block.starts), np.uint64)
        for starts, own in _columns(marked, "starts", "marks"):
            marks[np.searchsorted(block.starts, np.frombuffer(starts, np.int64))] = \
                np.frombuffer(own, np.uint64)
        marks = marks[block.first]
        # Later documents of the block lose all that the first one with the same segment has.
        later = np.flatnonzero(block.numbers > block.numbers[block.first])
        marks[later] = np.uint64((1 << 64) - 1) >> (64 - block.counts[later]).astype(np.uint64)
        hit = np.flatnonzero(marks)
        bits_set = np.unpackbits(marks[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, offset = np.nonzero(bits_set)
        begun = np.zeros(int(block.ends[-1]) + length, np.int32)
        begun[length + block.starts[hit][row] + offset] = 1
        begun = np.cumsum(begun)
        gone, spans, kept = begun[length:] > begun[:-length], [], []
        sizes = np.diff(block.ends, prepend=0)
        for end, size in zip(block.ends.tolist(), sizes.tolist()):
            own, text = gone[end - size:end], block.text[end - size:end]
            steps = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else own[:0]
            spans.append([{"start": a, "end": b} for a, b in steps.reshape(-1, 2).tolist()])
            kept.append((text[~own] if len(steps) else text).tobytes())
        interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"doc_id": block.rows.column("doc_id"), "n_bytes": pa.array(sizes),
                         "removed": pa.array(spans, pa.list_(interval)), "kept": pa.array(kept, pa.binary())})

    def beside(found: DataFrame, work, schema: str) -> DataFrame:
        return blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(work, schema)

    shared = (
        blocked.groupBy("block").applyInArrow(
            list_anchors, "block long, part long, keys binary, width long, shared binary, shared_width long")
        .groupBy("part").applyInArrow(find_shared, "block long, keys binary, width long"))
    segments = beside(shared, send_segments, "block long, part long, text binary, sizes binary, "
                                             "starts binary, numbers binary, keys binary, width long")
    marked = segments.groupBy("part").applyInArrow(merge, "block long, starts binary, marks binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return beside(marked, clean, f"doc_id {id_type}, n_bytes long, "
                                 "removed array<struct<start: long, end: long>>, kept binary")


def _columns(table: pa.Table, *names: str) -> zip:
    return zip(*(table.column(name).to_pylist() for name in names))


def _table(rows: list[tuple], block: int | None, names: list[str]) -> pa.Table:
    """Rows of whole numbers and bytes as a table, led by the block's number if one is given."""
    columns = list(zip(*rows)) if rows else [()] * len(names)
    numbers = ("part", "block", "width", "shared_width")
    out = {name: pa.array(column, pa.int64() if name in numbers else pa.binary())
           for name, column in zip(names, columns)}
    return pa.table(out if block is None else {"block": pa.array([block] * len(rows), pa.int64())} | out)
