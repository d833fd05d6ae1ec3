"""Phrase mining against plain counting of every word sequence.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from creditloom.llm import phrases


def plain_collocations(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    rows = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and
                   any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def _corpus():
    rng = random.Random(3)
    words = ["new", "York", "city", "of", "the", "été", "x\x00", "Ünion", "a", "b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice([".", ",", "\r\n", " "])
             + "New  York\tcity hall of fame", rng.choice(["en", "fr", None])) for i in range(150)]
    return docs + [(200, None, "en"), (201, "", "de"), (202, "...", "en"), (203, "go on " * 3000, "fr"),
                   (203, "go on " * 3000, "fr"), (None, "new york", "en")]


def test_same_phrases_as_plain_counting(spark):
    docs = _corpus()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, a int")
    for least, top in ((5, 2000), (30, 7)):
        found = phrases.collocations(table, least, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert set(map(tuple, found.collect())) == plain_collocations(docs, least, top)


def test_many_blocks_count_the_same(spark):
    table = spark.createDataFrame(_corpus(), "doc_id long, text string, lang string")
    whole, small = (set(map(tuple, phrases.frequent_sequences(table, 5, size).collect()))
                    for size in (8 << 20, 500))
    assert whole == small


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")
                                ).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    parts = [rng.zipf(1.3, 2000).astype(np.uint64) % np.uint64(5000) for _ in range(40)]
    truth = Counter(np.concatenate(parts).tolist())
    summary = phrases.Summary(capacity=1 + sum(truth.values()) // 300)
    for part in parts:
        summary.add(*np.unique(part, return_counts=True))
    frequent = set(summary.at_least(300).tolist())
    assert summary.lost > 0 and len(frequent) <= summary.capacity
    assert {key for key, count in truth.items() if count >= 300} <= frequent
