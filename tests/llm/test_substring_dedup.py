"""Words of repeated windows go, as comparing all windows one by one says."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creditloom.llm.substring_dedup import pack_sorted, remove_repeated_passages, unpack_sorted
from tests.llm.corpora import ODD, frame, prose



def plain(texts, size):
    seen, rows = set(), []
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone |= set(range(at, at + size))
            seen.add(window)
        kept = [w for n, w in enumerate(words) if n not in gone]
        rows.append((str(i), len(words), len(gone), b" ".join(kept).decode()))
    return sorted(rows)


@pytest.mark.parametrize("block_bytes", [700, 5000, 1 << 24])
def test_repeated_windows(spark, block_bytes):
    rng = random.Random(11)
    passages = [prose(i, 12) for i in range(6)]
    texts = [(i, " \n".join(rng.choice([prose(1000 + rng.randrange(10**6), 5), *passages])
                            for _ in range(rng.randrange(9)))) for i in range(80)]
    texts += [(200, "again " * 30), (201, "again " * 7), *ODD]
    rng.shuffle(texts)
    rows = remove_repeated_passages(frame(spark, texts), 6, block_bytes).collect()
    found = sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.removed), r.text)
                   for r in rows)
    assert found == plain(texts, 6)
    assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:]))


def test_packed_numbers_come_back():
    values = np.unique(np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64))
    assert (unpack_sorted(*pack_sorted(values)) == values).all()


def test_no_documents(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
