"""SimHash groups equal those of comparing every two fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from creditloom.llm import simhash
from tests.llm.corpora import ODD, frame, prose


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i:i + size] for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_of_documents(spark):
    rng = random.Random(3)
    texts = [(i, prose(i, 60)) for i in range(30)]
    for i in range(30, 90):  # near copies: one word changed in a long text
        words = prose(i % 5, 900).split()
        words[rng.randrange(len(words))] = "changed"
        texts.append((i, " ".join(words)))
    texts += [row for row in ODD if row[0] is not None]
    for tile_rows in (2, 2048):
        rows = simhash.near_duplicates(frame(spark, texts), tile_rows=tile_rows).collect()
        prints = {i: plain_fingerprint(t) for i, t in texts}
        ids = sorted(prints)
        group = plain_groups([prints[i] for i in ids], 3)
        expected = {i: ids[group[n]] for n, i in enumerate(ids)}
        assert len(rows) == len(texts)
        assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert sum(r.kept for r in rows) == len(set(expected.values()))


def test_every_pair_in_reach_is_found(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False))
             for _ in range(400)]
    prints = np.unique(np.concatenate(
        [base, [base[i % 40] ^ np.uint64(f) for i, f in enumerate(flips)]]).astype(np.uint64))
    distinct = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash._links(simhash._tiled_files(distinct, 8), 3)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    groups = plain_groups([int(p) for p in prints], 3)
    by_group: dict[int, set] = {}
    for p, g in zip(prints.view(np.int64).tolist(), groups):
        by_group.setdefault(g, set()).add(found.get(p, p))
    assert all(len(labels) == 1 for labels in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == len(by_group)


def test_five_bits_in_five_blocks_are_found(spark):
    far = sum(1 << b for b in (2, 15, 25, 35, 50))
    distinct = spark.createDataFrame([(12345,), (12345 ^ far,)], "fingerprint long")
    assert simhash._links(simhash._tiled_files(distinct, 8, 5), 5).count() == 1


def test_nulls_and_no_documents(spark):
    rows = simhash.near_duplicates(frame(spark, [(None, "alone here now"), (None, None)])).collect()
    assert [r.component_id for r in rows] == [None, None] and all(r.kept for r in rows)
    assert simhash.near_duplicates(frame(spark, [])).count() == 0
