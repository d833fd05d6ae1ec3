"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) and works on all documents
that the stage before it kept.  ``folder`` holds the tables ``documents`` and
``labels``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import line_crf, line_dedup, packing, secret_scan, simhash
from creditloom.llm.queries import WORD_BPE
from creditloom.llm.tables import read_table, text_version, tokenizer_file
from creditloom.sources.storage import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose lines are more likely bad than good."""
    model = line_crf.train(docs, read_table(spark, folder, "labels"))
    return docs.where(line_crf.quality_score(F.col("text"), model) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that ten or more documents share only where they come first."""
    cleaned = line_dedup.drop_repeated_lines(docs, min_documents=10, keep_first=True)
    return (cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows become one."""
    kept = simhash.near_duplicates(docs, shingle_words=3, max_bits=3).where("kept")
    return docs.join(kept.select(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_text")),
                     docs["doc_id"].eqNullSafe(F.col("kept_id"))
                     & (text_version() == F.col("kept_text")), "left_semi"
                     ).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return (secret_scan.mask_secrets(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(WORD_BPE), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again."""
    work = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
