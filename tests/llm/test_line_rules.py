"""Quality counts and verdicts equal those of plain loops over the texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from creditloom.llm.line_rules import apply_quality_rules, without_boilerplate
from tests.llm.corpora import ODD, SCHEMA, frame, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_of_each_document(spark):
    rng = random.Random(2)
    texts = [(i, "".join(w + rng.choice([" ", " ", " ", "\n", "\t ", " # ", "|", "\r\n"])
                         for w in prose(i, rng.randrange(150), rng.choice([3, 8, 3000])).split()))
             for i in range(120)]
    texts += [(200, "a b c a b c a b"), (201, "a b c a b"), (202, "a a a a"), (203, "x y"), *ODD]
    rows = apply_quality_rules(frame(spark, texts)).collect()
    found = sorted((str(r.doc_id), *r[1:6]) for r in rows)
    assert found == sorted((str(i), *plain_counts(t)) for i, t in texts)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_boilerplate_is_judged_per_host(spark):
    notice = "All Rights reserved " + prose(9, 60)
    rows = [(i, f"{notice}\n{prose(i, 10)}", "en", "a", 0) for i in range(12)]
    rows += [(100 + i, prose(100 + i, 80), "en", "a", 0) for i in range(60)]
    rows += [(200 + i, notice.upper(), "en", None if i else "b", 0) for i in range(3)]
    found = {r.doc_id: (r.base_failed, r.kept, r.n_boilerplate_words) for r in apply_quality_rules(
        spark.createDataFrame(rows, SCHEMA), min_documents=10).collect()}
    assert all(found[i] == (False, False, 63) for i in range(12))
    assert all(found[i] == (False, True, 0) for i in found if i >= 100)


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    notice, copied = prose(9, 60), prose(10, 80)
    rows = [(i, f"{notice}\n{prose(i, 10)}", "en", "a", 0) for i in range(12)]
    rows += [(100 + i, copied, "en", "a", 0) for i in range(15)]
    rows += [(200 + i, prose(200 + i, 80), "en", "a", 0) for i in range(300)]
    found = {r.doc_id: (r.kept, r.n_boilerplate_words) for r in apply_quality_rules(
        spark.createDataFrame(rows, SCHEMA), min_documents=10).collect()}
    assert all(found[i] == (False, 60) for i in range(12))
    assert all(found[i] == (True, 0) for i in found if i >= 100)


def test_no_documents(spark):
    assert apply_quality_rules(frame(spark, [])).count() == 0


def test_texts_without_boilerplate(spark):
    notice = "All Rights reserved"
    rows = [(i, f" {notice.upper()}\t\n\nown {i}\nown {i}", "en", "a", 0) for i in range(3)]
    rows += [(10, notice, "en", "a", 0), (11, notice, "en", None, 0), (12, None, "en", "a", 0),
             (None, f"{notice}\nrest", "en", "a", 0), (None, f"{notice}\nrest", "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("hashes", F.lit("extra"))
    cleaned = without_boilerplate(docs, min_documents=5)
    assert cleaned.columns == docs.columns
    found = sorted(((r.doc_id, r.source, r.text) for r in cleaned.collect()), key=repr)
    assert found == sorted([*((i, "a", f"\nown {i}\nown {i}") for i in range(3)), (10, "a", ""),
                            (11, None, notice), (12, "a", None), (None, "a", "rest"),
                            (None, "a", "rest")], key=repr)
    assert without_boilerplate(docs.where("false")).count() == 0
