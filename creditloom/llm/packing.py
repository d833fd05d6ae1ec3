"""Packing documents into training sequences of a fixed number of tokens, with few gaps.

The packing is decided on the number of pieces of each length, of which there
are at most as many as a sequence has tokens.  A gap is filled exactly by one,
two or three pieces whose lengths add up to it, as often as all of them are
available; what no exact combination fits goes where the least room is left.
Pieces of one length are interchangeable, so the plan for lengths becomes a
plan for pieces by numbering those of each length.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from creditloom.llm.tables import materialize, shuffle_width

#: The token that ends each document.
END = b"\0\0\0\0"
#: Words of Latin letters, perhaps with a mark behind them.  Lower-cased they keep their length; İ, which
#: becomes two characters that may join what stands behind them, is left out.
LETTERED = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")
#: Texts whose new words are encoded together.
TEXTS_AT_ONCE = 256


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words, remembered up to ``limit`` words.

    The tokenizer treats words apart from each other, drops case, and splits
    a run of letters from the punctuation behind it.  So new words of settled
    letters are encoded together, without case and the mark behind them, and
    told apart by the tokens that end a word.  All others are encoded as they
    stand and told apart by where their tokens start.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.lettered = Tokenizer.from_file(path)
        self.lettered.normalizer = normalizers.Sequence([])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[str]) -> None:
        """Encode those of the words that are new."""
        if len(self) > self.limit:
            self.clear()
        composed, lettered, others = [], set(), set()
        for word in filterfalse(self.__contains__, words):
            if match := LETTERED.fullmatch(word):
                body = match[1].lower()
                composed.append((word, body, match[2]))
                lettered.add(body)
            else:
                others.add(word)
        self._encode_lettered(list(filterfalse(self.__contains__, lettered)))
        self._encode(list(others))
        marks = {mark: self._ids(mark) for mark in ("", ".", ",")}
        for word, body, mark in composed:
            self[word] = self[body] + marks[mark]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_lettered(self, words: list[str]) -> None:
        found = self.lettered.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        ends, packed, start = 4 * (np.flatnonzero(self.ends_word[ids]) + 1), ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self[word], start = packed[start:end], end

    def _encode(self, words: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        token_starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        word_ends = np.cumsum([len(word) + 1 for word in words])
        start = 0
        for word, end in zip(words, (4 * np.searchsorted(token_starts, word_ends)).tolist()):
            self[word], start = ids[start:end], end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found: list[bytes | None] = []
        for words in split:
            try:
                found.append(b"".join(map(self.__getitem__, words)))
            except KeyError:
                found.append(None)
        missed = [words for words, ids in zip(split, found) if ids is None]
        if missed:
            self.learn(set().union(*missed))
        return [b"".join(map(self.__getitem__, words)) if ids is None else ids
                for words, ids in zip(split, found)]


@lru_cache(maxsize=1)
def known_words(path: str) -> WordIds:
    """The words that this process has encoded so far."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32."""

    def encoded(texts: pa.Array) -> Iterator[bytes]:
        words = known_words(tokenizer_path)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
            yield from words.encode([text or "" for text in part])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoded(batch.column("text"))):
                ids += END
                rows += [(row, start // capacity, start, min(capacity, len(ids) // 4 - start),
                          zlib.crc32(ids[4 * start:4 * (start + capacity)]))
                         for start in range(0, len(ids) // 4, capacity)]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])),
                 pa.array(columns[1].astype(np.int32)), *(pa.array(c) for c in columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def _pair_for(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
    """Two available lengths that add up to ``gap``, as unequal as possible."""
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = np.flatnonzero((free[longer] > 0) & (free[gap - longer] > 0)
                          & ((2 * longer != gap) | (free[longer] > 1)))
    return (int(longer[fits[0]]), gap - int(longer[fits[0]])) if len(fits) else None


def exact_fill(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``; ``free`` counts them."""
    if free[gap] > 0:
        return (gap,)
    if pair := _pair_for(gap, free):
        return pair
    for longest in (np.flatnonzero(free[:gap - 1] > 0)[::-1]).tolist():
        if 3 * longest < gap:
            return None
        free[longest] -= 1
        pair = _pair_for(gap - longest, free)
        free[longest] += 1
        if pair:
            return longest, *pair
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which piece lengths, for the given number of each length."""
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    full: list[tuple[int, tuple[int, ...]]] = []
    left: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while free[length]:
            free[length] -= 1
            fill = exact_fill(capacity - length, free) if length < capacity else ()
            free[length] += 1
            if fill is None:
                left.append((length, int(free[length])))
                free[length] = 0
                break
            lengths = (length, *fill)
            times = min(int(free[one]) // many for one, many in Counter(lengths).items())
            for one in lengths:
                free[one] -= times
            full.append((times, lengths))

    open_by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(times: int, lengths: tuple[int, ...]) -> None:
        if times:
            open_by_gap.setdefault(capacity - sum(lengths), []).append((times, lengths))

    for length, count in left:
        while count:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = min(count, capacity // length)
                put(count // each, (length,) * each)
                put(1 if count % each else 0, (length,) * (count % each))
                break
            times, lengths = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            used = min(times, count)
            put(times - used, lengths)
            put(used, (*lengths, length))
            count -= used
    return full + [group for groups in open_by_gap.values() for group in groups]


def _places(plan: list[tuple[int, tuple[int, ...]]], capacity: int) -> np.ndarray:
    """The plan as ranges of piece numbers: length, first number, first sequence, offset; sorted."""
    used, sequence, places = [0] * (capacity + 1), 0, []
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            places.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and a final 0; only longer ones are cut.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32 (unsigned,
    of the little-endian unsigned 32-bit ids), sequence_id, offset.  A NULL or
    empty text is the final 0 alone.  Repeated rows are packed as often as they
    occur; no documents give no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity))
    counts = {length: count for length, count in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity), capacity)

    columns = pieces.columns
    # Pieces of one length are numbered share by share, so a frequent length is spread over tasks.
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(docs.sparkSession)))
    shared = pieces.withColumn("share", share)
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (shared.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                      .alias("before")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (shared.withColumn("rank", F.row_number().over(within))
                .join(before, ["length", "share"])
                .withColumn("number", F.col("before") + F.col("rank") - 1)
                .select(*columns, "number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = np.searchsorted(places[:, 0], np.arange(capacity + 2))
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                lo, hi = by_length[length], by_length[length + 1]
                own = lengths == length
                at[own] = lo + np.searchsorted(places[lo:hi, 1], numbers[own], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(places[at, 2] + numbers - places[at, 1]),
                 pa.array(places[at, 3])],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
