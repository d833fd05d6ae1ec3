"""The corpus operators applied to whole tables, with production parameters.

Each function takes a Spark session and a folder of tables and returns one
row per document, piece or vector, with digests in place of texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import (
    byte_bpe,
    lexical_search,
    line_crf,
    line_dedup,
    line_rules,
    packing,
    phrases,
    secret_scan,
    simhash,
    string_dedup,
    substring_dedup,
    token_totals,
    vector_dedup,
)
from creditloom.llm.tables import read_table, tokenizer_file
from creditloom.sources.storage import store_for_source

BYTE_BPE = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each text without the lines that ten or more documents share, as a digest."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"),
                                             min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each text without passages of 20 or more words that occurred earlier, as a digest."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=20)
    lengths = F.transform("removed", lambda span: span.end - span.start)
    return cleaned.select(
        "doc_id", "n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version."""
    root = store_for_source(spark, folder).path("corpus", f"token_totals/{uuid.uuid4().hex}")
    totals = token_totals.TokenTotals(spark, root)
    totals.apply(1, token_totals.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), "byte_bpe_50k"))
    return totals.totals()


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it holds enough besides boilerplate."""
    return line_rules.apply_quality_rules(read_table(spark, folder, "documents"),
                                          host_column="source")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's byte-level BPE ids and what they decode to, as digests."""
    ranks = tokenizer_file(BYTE_BPE)
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text from 0 to 1, learnt from labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = line_crf.train(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", line_crf.held_out(F.col("doc_id")).alias("held_out"),
                        line_crf.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked at a cosine of 0.9 or more, with their groups."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"),
                                               min_cosine=0.9)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"),
                                   shingle_words=3, max_bits=3).drop("version")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_file(WORD_BPE), capacity=2048)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds secrets, with a count for each known form."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    known = [kind for kind in secret_scan.KINDS if kind != "random"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(known))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in known),
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"),
                                 read_table(spark, folder, "benchmark"), top=10)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each text without strings of 50 bytes that an earlier document has, as a digest."""
    cleaned = string_dedup.remove_repeated_strings(read_table(spark, folder, "documents"), length=50)
    lengths = F.transform("removed", lambda span: span.end - span.start)
    return cleaned.select(
        "doc_id", "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language among those found 30 times or more."""
    return phrases.collocations(read_table(spark, folder, "documents"), least=30, top=2000)
