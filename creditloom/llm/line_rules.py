"""Text quality rules, with lines that too many documents of a host share taken as boilerplate.

Everything here is DataFrame functions.  One pass over the texts keeps the
counts of each document and a hash and word count for each of its lines; all
else works on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.line_dedup import line_key
from creditloom.llm.tables import SPACES, materialize, text_version

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """Runs of characters other than white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_BREAK))


def with_repeated_words(docs: DataFrame, size: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words of ``words`` in windows of ``size`` that occur twice or more.

    Windows are hashed, and sorted together with their positions; equal ones
    are then neighbours.  As a hash shares a long with its position, the few
    windows found that way are compared once more by their whole hash.
    """
    count = F.greatest(F.size("words") - (size - 1), F.lit(0))
    windows = F.slice("hashes", 1, count)
    for offset in range(1, size):
        windows = F.zip_with(windows, F.slice("hashes", offset + 1, count),
                             lambda a, b: F.xxhash64(a, b))
    steps = {
        "hashes": F.transform("words", lambda word: F.xxhash64(word)),
        "windows": windows,
        "bits": F.expr("length(bin(size(windows)))"),
        "packed": F.expr("sort_array(transform(windows, (hash, i) -> shiftleft(hash, bits) | i))"),
        "near": F.expr("""transform(filter(packed, (p, i) ->
            shiftrightunsigned(p, bits) <=> shiftrightunsigned(get(packed, i - 1), bits)
            OR shiftrightunsigned(p, bits) <=> shiftrightunsigned(get(packed, i + 1), bits)),
            p -> int(p & (shiftleft(1L, bits) - 1)))"""),
        "found": F.expr("array_sort(transform(near, at -> struct(get(windows, at) AS hash, at)))"),
        "repeats": F.expr("""sort_array(transform(filter(found, (f, i) ->
            f.hash <=> get(found, i - 1).hash OR f.hash <=> get(found, i + 1).hash), f -> f.at))"""),
        "n_repeat_words": F.expr(f"""aggregate(transform(repeats, (at, i) ->
            least({size}, coalesce(get(repeats, i + 1) - at, {size}))), 0L, (a, b) -> a + b)"""),
    }
    for name, step in steps.items():
        docs = docs.withColumn(name, step)
    return docs.drop("words", *list(steps)[:-1])


def document_counts(docs: DataFrame, host_column: str) -> DataFrame:
    """The counts of each document, and its lines as hash and number of words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(host_column).cast("string").alias("host"),
                       text.alias("text"), F.monotonically_increasing_id().alias("row"),
                       text_version().alias("version"))
    with_word = F.filter("lines", lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = (
        rows.withColumn("words", words_of(F.col("text")))
        .withColumn("lines", F.split("text", "\n")).withColumn("lines", with_word)
        .select(
            "row", "doc_id", "host", "version", "words", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("lines", lambda line: F.struct(
                F.xxhash64(line_key(line)).alias("hash"),
                F.size(words_of(line)).alias("n_words"))).alias("lines")))
    return with_repeated_words(counted)


def boilerplate_lines(counts: DataFrame, min_documents: int) -> DataFrame:
    """host, hash of the lines in at least ``min_documents`` different texts of their host."""
    texts = (counts.select("host", "version", F.array_distinct("lines.hash").alias("hashes"))
             .dropDuplicates(["host", "version"]))
    return (texts.select("host", F.explode("hashes").alias("hash"))
            .groupBy("host", "hash").agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= min_documents).select("host", "hash"))


def apply_quality_rules(docs: DataFrame, host_column: str = "source", min_words: int = 50,
                        max_repeat_percent: int = 50, min_documents: int = 10) -> DataFrame:
    """Count words, symbols and repeats of each document, and judge it.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows.  Of the
    others, those are not ``kept`` that have fewer than ``min_words`` words
    left without boilerplate: lines in at least ``min_documents`` documents of
    their host, however large it is.  Exact copies of a text count as one
    document there, so a text isn't boilerplate for being copied.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_boilerplate_words, base_failed, kept.  A NULL text has
    no words; documents without a host are one host; repeated rows count as
    documents of their own.
    """
    counts = materialize(document_counts(docs, host_column))
    common = materialize(boilerplate_lines(counts, min_documents)
                         .select(F.col("host").alias("of"), F.col("hash").alias("common")))
    lines = counts.select("row", "host", F.inline(F.col("lines").cast(
        "array<struct<hash: long, line_words: int>>")))
    lost = (lines.join(common, (F.col("hash") == F.col("common"))
                       & F.col("host").eqNullSafe(F.col("of")))
            .groupBy("row").agg(F.sum("line_words").alias("lost")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        counts.drop("lines", "host", "version").join(lost, "row", "left")
        .withColumn("n_boilerplate_words", F.coalesce("lost", F.lit(0).cast("long")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "n_boilerplate_words", failed.alias("base_failed"),
                (~failed & (left >= min_words)).alias("kept")))


def without_boilerplate(docs: DataFrame, host_column: str = "source",
                        min_documents: int = 10) -> DataFrame:
    """``docs`` without the lines that ``apply_quality_rules`` takes for boilerplate.

    All rows and columns stay; only ``text`` changes.  Blank lines are kept, a
    NULL text stays NULL, and copies of a text lose the same lines.
    """
    host, version = F.col(host_column).cast("string"), text_version()
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    texts = materialize(
        docs.where(F.col("text").isNotNull())
        .select(host.alias("host"), version.alias("version"), F.transform(
            lines, lambda line: F.struct(F.xxhash64(line_key(line)).alias("hash"))).alias("lines"))
        .dropDuplicates(["host", "version"]))
    common = boilerplate_lines(texts, min_documents).select(
        F.col("host").alias("of"), F.col("hash").alias("common"))
    found = (texts.select("host", "version", F.explode("lines.hash").alias("hash"))
             .join(common, (F.col("hash") == F.col("common")) & F.col("host").eqNullSafe(F.col("of")))
             .groupBy("host", "version").agg(F.collect_set("hash").alias("hashes")))

    row, gone = docs.alias("row"), found.alias("gone")
    own_text = F.col("row.text")
    kept = F.filter(F.split(own_text, "\n"), lambda line: (
        (F.btrim(line, F.lit(SPACES)) == "")
        | ~F.array_contains("gone.hashes", F.xxhash64(line_key(line)))))
    text = F.when(F.col("gone.hashes").isNull(), own_text).otherwise(F.array_join(kept, "\n"))
    same = ((F.xxhash64(F.coalesce(own_text, F.lit(""))) == F.col("gone.version"))
            & F.col(f"row.{host_column}").cast("string").eqNullSafe(F.col("gone.host")))
    return row.join(gone, same, "left").select(
        *(text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
