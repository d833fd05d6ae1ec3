"""Repeated byte strings against a plain search for each of them.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creditloom.llm import string_dedup, suffix_merge


def plain_dedup(docs, length):
    """Removed byte positions per row, in the order given."""
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            string, number = data[i:i + length], -2**63 if doc_id is None else doc_id
            first[string] = min(first.get(string, number), number)
    out = []
    for doc_id, text in docs:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < (-2**63 if doc_id is None else doc_id):
                gone |= set(range(i, i + length))
        out.append((doc_id, len(data), len(gone),
                    bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def _corpus():
    rng = random.Random(11)
    words = [f"{rng.choice('aeiouéß')}{i:x}" for i in range(300)] + ["日本語", "x\x00"]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, license_line, long = prose(40), prose(14), prose(3000)
    docs = [(i, prose(rng.randint(0, 60))) for i in range(60)]
    docs += [(i, f"{prose(20)} {passage} {prose(5)}") for i in range(60, 70)]
    docs += [(i, f"{license_line}\n{prose(10)}") for i in range(70, 100)]
    docs += [(100, long), (101, long[:4000] + "!" + long[4000:]), (102, "ab" * 3000), (103, "ab" * 200),
             (104, None), (105, ""), (106, passage), (106, passage), (None, passage), (-5, long[100:160])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(("length", "block_bytes"), [(50, 4 << 20), (50, 3000), (31, 3000)])
def test_same_bytes_as_a_plain_search(spark, length, block_bytes):
    docs = _corpus()
    table = spark.createDataFrame([(*d, b"x") for d in docs], "doc_id long, text string, kept binary")
    found = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept))
             for r in string_dedup.remove_repeated_strings(table, length, block_bytes).collect()]

    def key(row):
        return str(row)

    assert sorted(found, key=key) == sorted(plain_dedup(docs, length), key=key)


def test_no_rows_and_lengths_out_of_range(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert string_dedup.remove_repeated_strings(empty).count() == 0
    with pytest.raises(ValueError):
        string_dedup.remove_repeated_strings(empty, length=10)


def test_merged_shards_number_equal_strings_alike():
    rng = np.random.default_rng(2)
    texts = [np.r_[rng.integers(97, 99, 400), suffix_merge.END].astype(np.uint8) for _ in range(3)]
    found = suffix_merge.common_strings([suffix_merge.Shard(t, 7) for t in texts], 7)
    numbers, strings = {}, {}
    for text, own in zip(texts, found):
        for i in range(len(text) - 7):
            string = text[i:i + 7].tobytes()
            assert numbers.setdefault(int(own[i]), string) == string
            assert strings.setdefault(string, int(own[i])) == own[i]


def test_only_the_given_starts_are_sorted():
    text = np.frombuffer(b"abcabcabcabd", np.uint8)
    starts = np.array([0, 3, 5, 6])
    order = suffix_merge.suffix_array(suffix_merge._leading(np.r_[text, np.zeros(8, np.uint8)]), starts, 6)
    assert starts[order].tolist() == [0, 3, 6, 5]
    first, again = suffix_merge.common_strings(
        [suffix_merge.Shard(text, 6, starts), suffix_merge.Shard(text[3:], 6, np.array([0, 3]))], 6)
    assert first[0] == first[1] == again[0] and first[3] == again[1]
    assert len({*first, *again}) == 3
