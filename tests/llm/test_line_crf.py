"""Marginals equal those summed over all labellings; held-out documents are classified well."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from creditloom.llm import line_crf
from creditloom.llm.tables import read_table
from tests.llm.corpora import ODD, frame, prose


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    counts, transition = np.array([3, 1, 5]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(9, 2))
    good, pairs = line_crf.forward_backward(scores, counts, transition)
    expected, expected_pairs, start = [], np.zeros((2, 2)), 0
    for count in counts:
        own = scores[start:start + count]
        weights = {y: np.exp(sum(own[t, s] for t, s in enumerate(y))
                             + sum(transition[a, b] for a, b in zip(y, y[1:])))
                   for y in product((0, 1), repeat=int(count))}
        total = sum(weights.values())
        expected += [sum(w for y, w in weights.items() if y[t]) / total for t in range(count)]
        for y, w in weights.items():
            for a, b in zip(y, y[1:]):
                expected_pairs[a, b] += w / total
        start += count
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_accuracy_on_held_out_documents(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = line_crf.train(docs, labels)
    score = line_crf.quality_score(docs["text"], model)
    rows = (docs.withColumn("score", score).join(labels, "doc_id")
            .where(line_crf.held_out(docs["doc_id"])).select("score", "quality").collect())
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    assert len(rows) > 80 and sum(right) / len(right) > 0.95


def test_odd_texts_and_missing_labels(spark):
    docs = frame(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = [r[0] for r in docs.select(
        line_crf.quality_score(docs["text"], line_crf.train(docs, none))).collect()]
    assert scores == [0.5] * len(ODD)
    one = spark.createDataFrame([(i, 1, 0) for i in range(900, 906)], none.schema)
    scores = [r[0] for r in docs.select(
        line_crf.quality_score(docs["text"], line_crf.train(docs, one))).collect()]
    assert min(scores) > 0.99
    model = line_crf.train(frame(spark, {1: prose(1, 5)}), none)
    assert frame(spark, []).select(line_crf.quality_score(F.col("text"), model)).count() == 0
