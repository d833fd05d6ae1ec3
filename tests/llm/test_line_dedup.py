"""Lines that many documents share go, as a plain count over all texts says."""

from __future__ import annotations

import random

import pytest

from creditloom.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import ODD, frame


def plain(texts, min_documents, keep_first):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    where: dict[str, list] = {}
    documents = sorted({(-1 if i is None else i, t or "") for i, t in texts})
    for doc in documents:
        for n, line in enumerate(doc[1].split("\n")):
            if key(line):
                where.setdefault(key(line), []).append((doc, n))
    gone = {k: v for k, v in where.items() if len({d for d, _ in v}) >= min_documents}
    rows = []
    for i, text in texts:
        doc = (-1 if i is None else i, text or "")
        lines = doc[1].split("\n")
        kept = [x for n, x in enumerate(lines) if key(x) not in gone
                or keep_first and gone[key(x)][0] == (doc, n)]
        rows.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(rows)


@pytest.mark.parametrize("min_documents, keep_first", [(3, False), (3, True), (2, True)])
def test_lines_of_many_documents(spark, min_documents, keep_first):
    rng = random.Random(7)
    texts = []
    for i in range(120):
        lines = [f"line {rng.randrange(150)}" for _ in range(rng.randrange(8))]
        lines += ["  The SAME for all\t", "the same for all"][:rng.randrange(3)] + ["", " "]
        rng.shuffle(lines)
        texts.append((i, "\n".join(lines)))
    texts += ODD
    docs = frame(spark, texts).selectExpr("*", "1 as version", "2 as id", "3 as dropped")
    cleaned = drop_repeated_lines(docs, min_documents, keep_first)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in cleaned.collect())
    assert found == plain(texts, min_documents, keep_first)


def test_no_documents(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
