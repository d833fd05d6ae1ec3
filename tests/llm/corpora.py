"""Small corpora that the tests build: invented words, copies, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark: SparkSession, texts: dict[int, str | None] | list[tuple], **extra) -> DataFrame:
    """Documents from {doc_id: text} or [(doc_id, text), ...]."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, extra.get("lang", "en"), extra.get("source", f"s{(i or 0) % 3}"), len(t or ""))
         for i, t in pairs], SCHEMA)


def word(n: int) -> str:
    """The ``n``-th invented word."""
    letters = ""
    while n or not letters:
        n, letter = divmod(n, 26)
        letters += chr(97 + letter)
    return letters


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(words))


#: Rows that operators must take as they come: NULLs, no words, white space only, a repeated row.
ODD = [(None, "no id at all"), (900, None), (901, ""), (902, " \n\t "), (903, "one"),
       (904, "said twice"), (904, "said twice"), (905, "é ß 漢字 \u00a0 \x1c 🙂")]
