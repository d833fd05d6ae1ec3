"""Links and groups of vectors equal those of the full cosine matrix."""

from __future__ import annotations

import numpy as np
import pytest

from creditloom.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(vectors: dict[int, list | None], min_cosine: float) -> dict[int, tuple]:
    usable = {i: np.array(v, float) for i, v in vectors.items()
              if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in usable if j != i and i in usable and
                 usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j])
                 >= min_cosine} for i in vectors}
    out = {}
    for i in vectors:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("tile_rows, block", [(40, 3), (4096, 16), (7, 8)])
def test_links_and_groups(spark, tile_rows, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 10))
    rows = [centres[rng.integers(12)] + rng.normal(size=10) * rng.choice([0.05, 0.3, 1])
            for _ in range(220)]
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rows)}
    vectors |= {300: vectors[5], 301: vectors[5], 302: [2 * x for x in vectors[5]], 303: None,
                304: [0.0] * 10, 305: [float("nan")] * 10, 306: [None] * 10, 307: []}
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    found = near_duplicate_vectors(docs, min_cosine=0.9, tile_rows=tile_rows,
                                   block_dimensions=block).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain(vectors, 0.9)


def test_vectors_of_a_rarer_length_link_too(spark):
    vectors = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [1.0, 0.01], 3: [1.0, 0.0, 0.0], 4: [2.0, 0.0, 0.0]}
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(docs).collect())) == [
        (0, 1, 0, True), (1, 0, 1, True), (2, 1, 0, False), (3, 1, 3, True), (4, 1, 3, False)]


def test_no_usable_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    row = near_duplicate_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).first()
    assert tuple(row) == (1, 0, 1, True)
