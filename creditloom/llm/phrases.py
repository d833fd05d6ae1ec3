"""Phrases whose words occur together more often than chance, in two passes over the texts.

The first pass finds which word sequences can be frequent at all.  Blocks of
documents count the hashes of their sequences and send them to the task that
is in charge of a hash range.  There a Misra-Gries summary takes them in.  It
holds more entries than the range's mass divided by the threshold, so whatever
it drops on the way, every frequent sequence is still in it at the end.  The
second pass counts just the survivors, by their words, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.substring_dedup import BASE, WordHashes, pack_sorted, unpack_sorted
from creditloom.llm.tables import materialize, shuffle_width

#: No phrase goes on behind one of these.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, makes every end a full stop and every tab a space.
PLAIN = bytes(46 if b in ENDS else 32 if b == 9 else b for b in range(256)).lower()
LONGEST = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


class Sequences:
    """The word sequences of a block of documents, as hashes over language and words."""

    def __init__(self, langs: list[str], texts: list[bytes], bits: int):
        self.words, ends, known = [], [], WordHashes()
        for text in texts:
            # The full stop behind each text keeps phrases from crossing documents.
            self.words += (text.translate(PLAIN) + b".").replace(b".", b" . ").split()
            ends.append(len(self.words))
        hashes = np.fromiter(map(known.__getitem__, self.words), np.uint64, len(self.words))
        stops = hashes == np.uint64(known[b"."])
        self.at = np.flatnonzero(~stops)
        self.owner = np.searchsorted(np.array(ends), self.at, side="right")
        self.hashes, self.piece = hashes[self.at], np.cumsum(stops)[self.at]
        seeds = np.array([known[lang.encode()] for lang in langs], np.uint64)
        self.seeds = seeds[self.owner] if langs else np.zeros(0, np.uint64)
        self.shift = np.uint64(64 - bits)

    def of_length(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a sequence of so many words starts, and its 64-bit hash."""
        count = max(0, len(self.at) - words + 1)
        starts = np.flatnonzero(self.piece[:count] == self.piece[words - 1:words - 1 + count])
        value = self.seeds[starts]
        for offset in range(words):
            value = value * BASE + self.hashes[starts + offset]
        return starts, value

    def short(self, hashes: np.ndarray) -> np.ndarray:
        """The leading bits of hashes, after mixing."""
        mixed = (hashes ^ (hashes >> np.uint64(32))) * MIX
        return mixed >> self.shift


class Summary:
    """Misra-Gries counts of at most ``capacity`` keys; none is short by more than ``lost``."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self.waiting) >= self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(keys for keys, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self.waiting)])
        self.waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
        self.keys, self.counts = keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
        if len(self.keys) > self.capacity:
            at = len(self.counts) - self.capacity - 1
            cut = int(np.partition(self.counts, at)[at])
            self.counts = self.counts - cut
            self.lost += cut
            kept = self.counts > 0
            self.keys, self.counts = self.keys[kept], self.counts[kept]

    def at_least(self, threshold: int) -> np.ndarray:
        """The keys that may occur ``threshold`` times, sorted."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def _pack_counts(counts: np.ndarray) -> tuple[bytes, int, bytes]:
    """Counts of which most are 1: where the others are, and what they are."""
    many = np.flatnonzero(counts > 1)
    packed, width = pack_sorted(many.astype(np.uint64)) if len(many) else (b"", 1)
    return packed, width, counts[many].astype("<u8").tobytes()


def frequent_sequences(docs: DataFrame, least: int = 30, block_bytes: int = 8 << 20) -> DataFrame:
    """Exact counts of all sequences of one to four words that occur ``least`` times in a language.

    Returns lang, words (their number), phrase (joined by spaces) and
    occurrences; the row with 0 words counts all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"), "doc_id")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    ranges = max(shuffle_width(docs.sparkSession), 1 + size // (64 << 20))
    bits = max(16, size.bit_length() + 2)
    share = (1 << bits) // ranges + 1
    blocked = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
                           "lang", "text")

    def sequences(table: pa.Table) -> Sequences:
        return Sequences(table.column("lang").to_pylist(), table.column("text").to_pylist(), bits)

    def send(table: pa.Table) -> pa.Table:
        own = sequences(table)
        values = np.concatenate([own.short(own.of_length(n)[1]) for n in range(1, LONGEST + 1)])
        keys, counts = np.unique(values, return_counts=True)
        at = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(share))
        rows = [(i, *pack_sorted(keys[lo:hi]), *_pack_counts(counts[lo:hi]))
                for i, (lo, hi) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())) if hi > lo]
        number = table.column("block")[0].as_py()
        part, hashes, width, many, many_width, many_counts = zip(*rows) if rows else [()] * 6
        return pa.table({
            "part": pa.array(part, pa.int64()), "block": pa.array([number] * len(rows), pa.int64()),
            "hashes": pa.array(hashes, pa.binary()), "width": pa.array(width, pa.int64()),
            "many": pa.array(many, pa.binary()), "many_width": pa.array(many_width, pa.int64()),
            "many_counts": pa.array(many_counts, pa.binary())})

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys = unpack_sorted(row["hashes"], row["width"])
        counts = np.ones(len(keys), np.int64)
        if row["many"]:
            counts[unpack_sorted(row["many"], row["many_width"]).astype(np.int64)] = np.frombuffer(
                row["many_counts"], "<u8")
        return keys, counts

    def survive(table: pa.Table) -> pa.Table:
        rows = [{name: table.column(name)[i].as_py() for name in table.column_names}
                for i in range(table.num_rows)]
        mass = sum(int(unpack(row)[1].sum()) for row in rows)
        summary = Summary(capacity=1 + mass // least)
        for row in rows:
            summary.add(*unpack(row))
        frequent, out = summary.at_least(least), []
        for row in rows:
            keys = unpack(row)[0]
            found = np.searchsorted(frequent, keys)
            found = keys[(found < len(frequent)) & (np.append(frequent, 0)[found] == keys)]
            if len(found):
                out.append((row["block"], *pack_sorted(found)))
        block, hashes, width = zip(*out) if out else [()] * 3
        return pa.table({"block": pa.array(block, pa.int64()), "hashes": pa.array(hashes, pa.binary()),
                         "width": pa.array(width, pa.int64())})

    def count(table: pa.Table, survivors: pa.Table) -> pa.Table:
        own, langs = sequences(table), table.column("lang").to_pylist()
        keys = [unpack_sorted(h, w) for h, w in zip(survivors.column("hashes").to_pylist(),
                                                    survivors.column("width").to_pylist())]
        keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        low = np.uint64((1 << 22) - 1)
        maybe = np.zeros(1 << 22, bool)
        maybe[keys & low] = True
        out: list[tuple[str, int, bytes, int]] = []
        per_text = np.bincount(own.owner, minlength=len(langs)).tolist()
        out += [(lang, 0, b"", words) for lang, words in zip(langs, per_text) if words]
        for n in range(1, LONGEST + 1):
            starts, hashes = own.of_length(n)
            short = own.short(hashes)
            near = np.flatnonzero(maybe[short & low])
            found = np.searchsorted(keys, short[near])
            near = near[(found < len(keys)) & (np.append(keys, 0)[found] == short[near])]
            _, first, times = np.unique(hashes[near], return_index=True, return_counts=True)
            first = starts[near[first]]
            for at, owner, many in zip(own.at[first].tolist(), own.owner[first].tolist(),
                                       times.tolist()):
                out.append((langs[owner], n, b" ".join(own.words[at:at + n]), many))
        lang, words, phrase, times = zip(*out) if out else [()] * 4
        return pa.table({"lang": pa.array(lang, pa.string()), "words": pa.array(words, pa.int32()),
                         "phrase": pa.array(phrase, pa.binary()).cast(pa.string()),
                         "occurrences": pa.array(times, pa.int64())})

    survivors = (
        blocked.groupBy("block").applyInArrow(
            send, "part long, block long, hashes binary, width long, many binary, many_width long, "
                  "many_counts binary")
        .groupBy("part").applyInArrow(survive, "block long, hashes binary, width long"))
    counted = blocked.groupBy("block").cogroup(survivors.groupBy("block")).applyInArrow(
        count, "lang string, words int, phrase string, occurrences long")
    return (counted.groupBy("lang", "words", "phrase").agg(F.sum("occurrences").alias("occurrences"))
            .where((F.col("occurrences") >= least) | (F.col("words") == 0)))


def _parts(rows: DataFrame, sizes: str, name: str) -> DataFrame:
    """A row for each run of words inside a phrase whose length ``sizes`` allows."""
    runs = (f"flatten(transform({sizes}, n -> transform(sequence(1, words - n + 1), "
            "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    return rows.select("lang", "a", F.explode(F.expr(runs)).alias(name))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language by how firmly their words belong together.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those
    of its two parts), n (all words of the language) and score, which is
    2,000,000 * a / (l + r), rounded down, for the cut that gives the least;
    the first such cut counts.  Phrases of which a longer frequent one covers
    80 % of the occurrences are left out.  Text is lower-cased (A-Z only);
    punctuation and line ends separate phrases.  A NULL lang is ``und``, a
    NULL text is empty, and repeated rows all count.  No frequent phrase, no row.
    """
    found = materialize(frequent_sequences(docs, least))
    totals = found.where("words = 0").select("lang", F.col("occurrences").alias("n"))
    phrases = found.where("words >= 2").select("lang", "phrase", "words", F.col("occurrences").alias("a"))
    part = found.where(f"words BETWEEN 1 AND {LONGEST - 1}")
    cuts = phrases.select("lang", "phrase", "a", F.posexplode(F.expr(
        "transform(sequence(1, words - 1), k -> struct("
        "array_join(slice(split(phrase, ' '), 1, k), ' ') AS head, "
        "array_join(slice(split(phrase, ' '), k + 1, words - k), ' ') AS tail))")).alias("k", "cut"))
    heads = part.select("lang", F.col("phrase").alias("head"), F.col("occurrences").alias("l"))
    tails = part.select("lang", F.col("phrase").alias("tail"), F.col("occurrences").alias("r"))
    # Decimals, because the product may pass 64 bits; div rounds down and is exact.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)")
    scored = (
        cuts.select("lang", "phrase", "a", "k", "cut.head", "cut.tail")
        .join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    covered = (_parts(phrases.where("words > 2"), "sequence(2, words - 1)", "phrase")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where("longer IS NULL OR 100 * longer < 80 * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
