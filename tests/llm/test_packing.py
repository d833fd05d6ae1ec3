"""Packing keeps every token once, without overlaps, in close to the fewest sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from creditloom.llm import packing
from creditloom.llm.tables import tokenizer_file
from tests.llm.corpora import ODD, frame, prose


def check_plan(counts: dict[int, int], capacity: int) -> int:
    plan = packing.plan_sequences(counts, capacity)
    used = Counter()
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= capacity
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)
    return sum(times for times, _ in plan)


def test_plan_is_close_to_the_bound():
    rng = random.Random(5)
    counts = dict(Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20000)))
    bound = math.ceil(sum(k * v for k, v in counts.items()) / 2048)
    assert check_plan(counts, 2048) <= 1.001 * bound


def test_plan_of_hot_and_awkward_lengths():
    assert check_plan({3: 1000}, 8) == 500
    assert check_plan({5: 7, 3: 2}, 8) == 7
    assert check_plan({1: 5}, 8) == 1
    assert check_plan({}, 8) == 0
    # 4+4, 3+3+2: exact combinations of one piece, a pair and a triple.
    assert check_plan({4: 2, 3: 2, 2: 1}, 8) == 2


def test_pieces_and_places(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [(i, prose(i, 20 * i)) for i in range(12)] + [
        (50, "Hello, World... don't STOP. İstanbul' café, <|endoftext|> 42,5"), *ODD]
    rows = packing.pack_documents(frame(spark, texts), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(str(doc_id), at // 64, at, len(ids[at:at + 64]),
                      zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes()))
                     for at in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), *r[1:5]) for r in rows) == sorted(expected)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(frame(spark, []), path).count() == 0


def test_words_have_the_ids_of_the_library():
    """Random strings over many scripts, marks and letters whose lower case is longer."""
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(9)
    letters = "abcXYZéÉßİıŞǅΣςжЖأ日ख़ﬁ\u0301\u0307 ..,,'-0१\n\t\xa0"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(6000)]
    texts += ["BELEDİYESİ.", "İ, İ. İ", "don't. STOP,,"]
    words = packing.WordIds(path, limit=3000)
    for start in range(0, len(texts), 500):
        part = texts[start:start + 500]
        for text, ids in zip(part, words.encode(part)):
            own = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids == np.array(own, "<u4").tobytes(), text
