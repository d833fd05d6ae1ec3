"""Totals after inserts, revisions, deletes and repeated batches equal a plain recount."""

from __future__ import annotations

from creditloom.llm.token_totals import TokenTotals, count_tokens
from creditloom.llm.tables import tokenizer_file
from tests.llm.corpora import ODD, frame

SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def totals(store):
    return {(r.source, r.lang, r.tokenizer): (r.n_documents, r.n_tokens)
            for r in store.totals().collect()}


def test_changes_add_up_and_batches_are_idempotent(spark, tmp_path):
    store = TokenTotals(spark, str(tmp_path / "totals"))
    first = spark.createDataFrame(
        [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "fr", "v1", 7),
         (3, None, "fr", "v1", 7)], SCHEMA)
    second = spark.createDataFrame(
        [(1, "b", "en", "v1", 12), (2, "a", "en", "v1", None), (4, "a", "en", "v2", 1),
         (9, "a", "en", "v1", None)], SCHEMA)
    store.apply(1, first)
    assert totals(store) == {("a", "en", "v1"): (2, 15), (None, "fr", "v1"): (1, 7)}
    for _ in range(2):
        store.apply(2, second)
        assert totals(store) == {("b", "en", "v1"): (1, 12), (None, "fr", "v1"): (1, 7),
                                 ("a", "en", "v2"): (1, 1)}


def test_texts_without_an_id_of_their_own_all_count(spark, tmp_path):
    def batch(*rows):
        docs = frame(spark, list(rows), source="a")
        return count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), "v")

    def documents():
        return store.totals().groupBy().sum("n_documents").first()[0]

    store = TokenTotals(spark, str(tmp_path / "totals"))
    store.apply(1, batch((None, "one"), (None, "two"), (None, "two"), (5, "three"), (5, "four")))
    assert documents() == 4
    store.apply(2, batch((None, "two"), (None, "six"), (5, "seven")))
    assert documents() == 4


def test_counts_of_odd_texts(spark):
    rows = count_tokens(frame(spark, ODD), tokenizer_file("byte_bpe_50k.tiktoken"), "v").collect()
    assert len(rows) == len(ODD)
    assert {r.n_tokens for r in rows if r.doc_id in (900, 901)} == {0}
