"""Exact vector searches against brute force, on made-up vectors with ties, copies and odd rows."""

import math

import numpy as np
import pytest

from feedscope.llm import vectors as V
from feedscope.llm.negatives import mine_hard_negatives
from feedscope.llm.search import search_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, v int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(400, 12)).astype(np.float32)
    base[100:160] = base[7] + rng.normal(size=(60, 12)) * 0.02   # near copies
    base[200:240] = base[9]                                      # copies: ties
    base[300:320] = np.round(base[300:320])
    label = rng.integers(0, 3, 400)
    out = [(int(i), [float(x) for x in base[i]], int(label[i]), "x", 1) for i in range(400)]
    out += [(1000, None, 1, None, None), (1001, [1.0] * 11 + [None], 1, "", 2), (1002, [float("nan")] * 12, 1, "", 2),
            (1003, [float("inf")] + [0.0] * 11, 1, "", 2), (1004, [0.0] * 12, None, "", 2), (None, [1.0] * 12, 1, "", 2),
            (1005, [1.0, 2.0], 1, "", 2), (1010, [-1.0, 0.5], 2, "", 2), (1020, [], 1, "", 2), (1030, [3e5] * 12, 0, "", 2)]
    return out + out[:30]  # repeated rows


def _whole(rows):
    known = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            known[i] = (np.array([math.floor(256 * x) for x in v], dtype=object), label)
    return known


def _scores(known, own, rows=None):
    q = known[own][0]
    found = [(-int((q * v).sum()) if len(v) else 0, i) for i, (v, _) in known.items() if i != own and len(v) == len(q)]
    return [(i, -s) for s, i in sorted(found)]


@pytest.mark.parametrize("shard", [8192, 50])
def test_search_finds_the_best(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(V, "SHARD_ROWS", shard)
    monkeypatch.setattr(V, "BLOCK_ROWS", 3 * shard)
    df = spark.createDataFrame(rows, SCHEMA)
    known = _whole(rows)
    want = [(q, n + 1, i, s) for q in known if q % 10 == 0 for n, (i, s) in enumerate(_scores(known, q)[:5])]
    got = search_vectors(df.where("vec_id % 10 = 0"), df, 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert search_vectors(df.where("false"), df).count() == 0
    assert search_vectors(df, df.where("false")).count() == 0


@pytest.mark.parametrize("shard", [8192, 50])
def test_negatives_lie_in_their_windows(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(V, "SHARD_ROWS", shard)
    df = spark.createDataFrame(rows, SCHEMA)
    known = {i: x for i, x in _whole(rows).items() if x[1] is not None}
    want = []
    for a in (i for i in known if i % 10 == 0):
        scores = _scores(known, a)
        for p, ps in [x for x in scores if known[x[0]][1] == known[a][1]][:5]:
            inside = [x for x in scores if known[x[0]][1] != known[a][1] and 50 * ps <= 100 * x[1] <= 95 * ps]
            want += [(a, p, n + 1, i, ps, s) for n, (i, s) in enumerate(inside[:3])]
    got = mine_hard_negatives(df.where("vec_id % 10 = 0"), df).collect()
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(df.where("false"), df).count() == 0
