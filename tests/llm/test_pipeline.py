"""The stages one after the other: what goes, what stays, and that odd tables pass."""

from __future__ import annotations

import pytest

import corpus_pipeline
from creditloom.llm.tables import read_table
from tests.conftest import data_root
from tests.llm.corpora import frame, prose


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_run(spark, tables):
    folder = f"{data_root()}/{tables}"
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                              "offset"]
    documents = read_table(spark, folder, "documents")
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()


def test_stages_between(spark, sf001):
    shared = "A notice that many share."
    texts = {i: f"{shared}\n{prose(i, 300)}" for i in range(20)}
    texts |= {100: texts[3], 101: texts[3]}
    docs = frame(spark, texts)
    lines = corpus_pipeline.drop_shared_lines(spark, docs, sf001)
    assert lines.columns == docs.columns
    kept = {r.doc_id: r.text for r in lines.collect()}
    assert [i for i, text in kept.items() if shared in text] == [0]
    one_each = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    assert one_each.columns == docs.columns
    assert sorted(r.doc_id for r in one_each.collect()) == list(range(20))


def test_near_copies_without_an_id_of_their_own_go(spark, sf001):
    rows = [(i, version) for i, text in [(None, prose(1, 90)), (None, prose(2, 90)), (5, prose(3, 90))]
            for version in (text, text.upper())]
    one_each = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), sf001).collect()
    assert sorted(r.text.lower() for r in one_each) == sorted(prose(n, 90) for n in (1, 2, 3))
