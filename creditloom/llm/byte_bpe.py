"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

A pre-token boundary depends only on the text after it.  So when two
neighbouring chunks, pre-tokenised on their own, share a boundary inside their
overlap, both agree on everything behind it, and the text can be cut there.
The pieces between such cuts are encoded apart and their ids joined.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.tables import materialize

#: The split pattern published with the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The longest text that the pattern looks at beyond the start of a match before it decides.
LOOKAHEAD = 3


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@lru_cache(maxsize=2)
def load_vocabulary(ranks_path: str) -> list[bytes]:
    """The raw bytes of each token id."""
    encoding = load_encoding(ranks_path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def boundaries(text: str) -> list[int]:
    """Where pre-tokens start when ``text`` is split from its beginning."""
    return [match.start() for match in regex.finditer(PATTERN, text)]


def _encode_column(df: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``text`` by ``token_ids``; the other columns stay."""
    kept = [field for field in df.schema.fields if field.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            ids = [encode_text(encoding, text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(ids, pa.binary())],
                [f.name for f in kept] + ["token_ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return df.mapInArrow(encode, f"{schema}, token_ids binary")


def _chunks(df: DataFrame, size: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each text, numbered by ``k``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text")):
                text = text.as_py()
                starts = range(0, len(text), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(starts), pa.int64()),
                     pa.array(range(len(starts)), pa.int64()),
                     pa.array([text[s:s + size + overlap] for s in starts], pa.string())],
                    ["row", "k", "chunk"])

    return df.select("row", "text").mapInArrow(cut, "row long, k long, chunk string")


def _with_boundaries(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Add the pre-token starts in both overlaps of a chunk, counted from the next chunk's start.

    ``head`` holds those in the overlap with the previous chunk, ``tail``
    those in the overlap with the next one, as far as the cut end of the chunk
    cannot have moved them.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk in batch.column("chunk"):
                text = chunk.as_py()
                starts = np.array(boundaries(text), dtype=np.int64)
                sure = starts[starts <= len(text) - LOOKAHEAD]
                heads.append(starts[starts < overlap].tolist())
                tails.append((sure[sure >= size] - size).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))],
                [*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(
        split, "row long, k long, chunk string, head array<long>, tail array<long>")


def _stitched_pieces(chunks: DataFrame, size: int) -> DataFrame:
    """Texts between the first boundaries that neighbouring chunks share: row, piece, text.

    Where an overlap holds no shared boundary (a run of letters longer than
    the overlap), the rest of that document stays one piece.
    """
    order = Window.partitionBy("row").orderBy("k")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    met = F.array_min(F.array_intersect(F.lag("tail").over(order), F.col("head")))
    pieces = (
        chunks
        .withColumn("start", F.when(F.col("k") == 0, F.lit(0)).otherwise(met))
        .withColumn("synced", F.min(F.col("start").isNotNull()).over(so_far))
        .withColumn("start", F.when(F.col("synced"), F.col("start")).otherwise(0))
        .withColumn("piece", F.max(F.when(F.col("synced"), F.col("k"))).over(so_far))
        .withColumn("stop", F.lead("start").over(order) + size)
        .withColumn("part", F.expr(
            "substring(chunk, int(start + 1), int(coalesce(stop, length(chunk)) - start))"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("k", "part")))
    return (pieces.groupBy("row", "piece").agg(ordered.alias("parts"))
            .select("row", "piece", F.array_join("parts.part", "").alias("text")))


def encode_documents(docs: DataFrame, ranks_path: str, chunk_chars: int = 32768,
                     overlap_chars: int = 1024) -> DataFrame:
    """Token ids of every text: doc_id, token_ids (little-endian unsigned 32-bit).

    Texts of at most ``chunk_chars`` characters are encoded where they are
    read.  Longer ones are cut into overlapping chunks that are dealt over all
    tasks, pre-tokenised, stitched, and encoded piece by piece.  A NULL or
    empty text has no tokens.  Repeated rows each give a row; other columns of
    ``docs`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = _encode_column(rows.where(~is_long), ranks_path)

    # Rows are numbered once and kept: a rerun after a lost executor might number them otherwise.
    long_rows = materialize(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    chunks = _chunks(long_rows, chunk_chars, overlap_chars).repartition("row", "k")
    pieces = _stitched_pieces(_with_boundaries(chunks, chunk_chars, overlap_chars), chunk_chars)
    encoded = _encode_column(pieces.repartition("row", "piece"), ranks_path)
    in_order = F.array_sort(F.collect_list(F.struct("piece", F.hex("token_ids").alias("ids"))))
    joined = (encoded.groupBy("row").agg(in_order.alias("pieces"))
              .select("row", F.unhex(F.array_join("pieces.ids", "")).alias("token_ids")))
    return short.unionByName(
        long_rows.select("row", "doc_id").join(joined, "row").select("doc_id", "token_ids"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the raw bytes of the tokens, joined."""
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            texts = [b"".join(map(vocabulary.__getitem__,
                                  np.frombuffer(ids.as_py(), dtype="<u4").tolist()))
                     for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*columns, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")
