"""Encoding in chunks gives the ids of the whole text; decoding gives the text back."""

from __future__ import annotations

import numpy as np
import pytest

from creditloom.llm import byte_bpe
from creditloom.llm.tables import tokenizer_file
from tests.llm.corpora import ODD, frame, prose

TEXTS = [
    (1, prose(1, 400)), (2, "don't we'll they've  \n\n  x" * 40), (3, "a" * 700 + " b" * 50),
    (4, "12345 " * 100 + "!?" * 90), (5, " " * 300 + "end"), (6, "漢字かな交じり文 🙂🙂 " * 30), *ODD,
]


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (100, 40), (32768, 1024)])
def test_chunked_encoding_equals_whole(spark, chunk, overlap):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = frame(spark, TEXTS)
    rows = byte_bpe.decode_documents(
        byte_bpe.encode_documents(docs, ranks, chunk, overlap), ranks).collect()
    encoding = byte_bpe.load_encoding(ranks)
    found = sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded))
                   for r in rows)
    expected = sorted((str(i), encoding.encode_ordinary(t or ""), (t or "").encode())
                      for i, t in TEXTS)
    assert found == expected


def test_no_documents(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert byte_bpe.encode_documents(frame(spark, []), ranks).count() == 0
