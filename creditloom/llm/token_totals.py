"""Token totals by source, language and tokenizer version, kept up to date from changes.

Every change of a document becomes signed rows: minus what was counted for it
before, plus what counts now.  Totals are sums of such rows, so inserts,
deletes and revised counts all add up, in any number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.byte_bpe import load_encoding
from creditloom.llm.tables import text_version
from creditloom.sources.storage import read_or_none

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, ranks_path: str, tokenizer: str) -> DataFrame:
    """Byte-level BPE token count of each whole text, as rows for ``TokenTotals.apply``.

    A NULL text counts as empty.  ``version`` tells apart texts that share an id or have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            counts = [len(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()))
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "version", "source", "lang")),
                 pa.array(counts, pa.int64())],
                ["doc_id", "version", "source", "lang", "n_tokens"])

    return (docs.select("doc_id", text_version().alias("version"), "source", "lang", "text")
            .mapInArrow(count, "doc_id long, version long, source string, lang string, n_tokens long")
            .withColumn("tokenizer", F.lit(tokenizer)))


@dataclass(frozen=True)
class TokenTotals:
    """Signed rows and their sums per batch, as Parquet below ``path``.

    Batches are numbered and applied in order.  Applying a number again
    replaces what that batch wrote, so a batch that was stopped or delivered
    twice counts once; batches after it must then be applied again too.
    """

    spark: SparkSession
    path: str

    def _batch(self, kind: str, batch: int) -> str:
        return f"{self.path.rstrip('/')}/{kind}/batch={batch}"

    def _stored(self, kind: str) -> DataFrame | None:
        path = f"{self.path.rstrip('/')}/{kind}"
        if read_or_none(self.spark, path) is None:
            return None
        # Batches stored by earlier releases have no version.
        rows = self.spark.read.option("mergeSchema", True).parquet(path)
        return (rows if "version" in rows.columns
                else rows.withColumn("version", F.lit(None).cast("long")))

    def apply(self, batch: int, changes: DataFrame) -> None:
        """Count a batch of doc_id, source, lang, tokenizer, n_tokens and, if given, version.

        A NULL ``n_tokens`` deletes the document's count under that tokenizer.
        A document given twice under one tokenizer counts once, with its
        largest row; a NULL doc_id, source or language is a value of its own.
        Rows of one batch that differ in ``version`` are documents of their
        own.  A later batch replaces all versions of an id; without an id, only
        the same version.
        """
        if "version" not in changes.columns:
            changes = changes.withColumn("version", F.lit(None).cast("long"))
        fields = ("n_tokens", "source", "lang")
        latest = (changes.groupBy("doc_id", "version", "tokenizer")
                  .agg(F.max(F.struct(*fields)).alias("now"))
                  .select("doc_id", "version", "tokenizer", *(f"now.{c}" for c in fields)))
        added = latest.where("n_tokens IS NOT NULL").withColumn("n_documents", F.lit(1))
        signed = added
        before = self._stored("documents")
        if before is not None:
            known = before.where(F.col("batch") < batch)
            touched = latest.select(
                F.col("doc_id").alias("id"), F.col("tokenizer").alias("by"),
                F.when(F.col("doc_id").isNull(), F.col("version")).alias("text_of"))
            own_text = F.when(known["doc_id"].isNull(), known["version"])
            removed = (
                known.join(touched, known["doc_id"].eqNullSafe(touched["id"])
                           & known["tokenizer"].eqNullSafe(touched["by"])
                           & own_text.eqNullSafe(touched["text_of"]), "left_semi")
                .groupBy("doc_id", "version", *KEYS)
                .agg((-F.sum("n_tokens")).alias("n_tokens"),
                     (-F.sum("n_documents")).cast("int").alias("n_documents"))
                .where("n_documents != 0"))
            signed = added.unionByName(removed)
        signed.write.mode("overwrite").parquet(self._batch("documents", batch))
        written = self.spark.read.parquet(self._batch("documents", batch))
        (written.groupBy(*KEYS)
         .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
         .write.mode("overwrite").parquet(self._batch("sums", batch)))

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version."""
        return (self.spark.read.parquet(f"{self.path.rstrip('/')}/sums")
                .groupBy(*KEYS)
                .agg(F.sum("n_documents").alias("n_documents"),
                     F.sum("n_tokens").alias("n_tokens"))
                .where("n_documents != 0"))
