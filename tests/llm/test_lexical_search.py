"""Ranked search against a plain reckoning of every document's score.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from creditloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def plain_search(docs, items, top=10):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text, *_ in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, length = len(counted), sum(c.total() for _, c in counted)
    found = set()
    for item_id in {i for i, _ in items}:
        words = {t for i, text in items if i == item_id for t in plain_terms(text)}
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // length
            score = 0
            for t in words & set(c):
                df = sum(t in other for _, other in counted)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1):
            found.add((item_id, rank, doc_id, -score))
    return found


def _corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "İstanbul", "x\x00y", "a-b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "w1 " * 5000), (304, docs[3][1]),
             (305, docs[3][1])]
    items = [(i, " ".join(rng.sample(words, 8))) for i in range(20)]
    items += [(20, " ".join(words) + " W3 " + " ".join(f"z{i}" for i in range(80))), (21, None),
              (22, "nowhere"), (0, "w5 w6")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [4 << 20, 100])
def test_same_documents_as_a_full_reckoning(spark, item_bytes):
    docs, items = _corpus()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    found = lexical_search.search(table.repartition(3), queries, item_bytes=item_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, found.collect())) == plain_search(docs, items)


def test_empty_tables(spark):
    docs, items = _corpus()
    some_docs = spark.createDataFrame(docs, "doc_id long, text string")
    some_items = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.search(some_docs.where("false"), some_items).count() == 0
    assert lexical_search.search(some_docs, some_items.where("false")).count() == 0
