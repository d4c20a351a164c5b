"""Vector operators against brute force, with vectors that cannot be compared. All rows are made up."""

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creditlab.llm import similar_vectors as module
from creditlab.llm.nearest import nearest_vectors
from creditlab.llm.similar_vectors import link_cell, sides, similar_vectors

NAN = float("nan")
SCHEMA = "vec_id long, embedding array<double>, component_id string"  # the last name clashes with a result's


def made_up_vectors():
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + random.normal(size=16) * (0.1 if i % 3 else 0.6)).tolist(), "x") for i in range(300)]
    odd = [None, [], [0.0] * 16, [NAN] * 16, [None] * 16, [1.0, 2.0]]
    return rows + [(300 + i, rows[7][1], None) for i in range(5)] + [(400 + i, v, None) for i, v in enumerate(odd)]


def usable(rows):
    good = [(i, v) for i, v, _ in rows if i < 400]
    return [i for i, _ in good], np.array([v for _, v in good])


def test_similar_vectors_match_brute_force(spark):
    rows = made_up_vectors()
    ids, x = usable(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(near, group[None, :], len(ids)).min(1))
    want = {(i, int(near[k].sum()) - 1, ids[group[k]], i == ids[group[k]]) for k, i in enumerate(ids)}
    want |= {(i, 0, i, True) for i, _, _ in rows if i >= 400}
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.collect()} == want


def test_vectors_without_structure_share_one_cell(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 20)
    dealt = []
    monkeypatch.setattr(module, "sides", lambda *cell: dealt.append(cell) or sides(*cell))
    x = np.random.default_rng(5).normal(size=(400, 8)).astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = similar_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(links.tolist()))
    assert dealt[-1] == (400, 400, 100)


def test_a_chain_stays_whole_over_several_steps():
    turns = np.radians(20 * np.arange(6))
    chain = np.column_stack([np.cos(turns), np.sin(turns)]).tolist()
    for ids in permutations(range(1, 7)):
        for order in ([2, 3, 0, 1, 4, 5], [0, 1, 2, 3, 4, 5]):
            names, vectors = [ids[k] for k in order], [chain[k] for k in order]
            block = pa.table({"home": [True] * 6 + [False] * 6, "vec_id": names * 2, "copies": [1] * 12, "vector": vectors * 2})
            for step in (1, 2):
                found = link_cell(block, 0.9, step).to_pydict()
                group = {i: i for i in ids}
                for _ in ids:
                    for a, b in zip(found["a"], found["b"]):
                        group[a] = group[b] = min(group[a], group[b])
                assert set(group.values()) == {1}
                assert sum(found["links"]) == 10


def test_nearest_vectors_find_nearly_all(spark):
    rows = made_up_vectors()
    ids, x = usable(rows)
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, count=5).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for k, i in enumerate(ids):
        if i % 20 == 0:
            scores = sorted((-round(float(x[k] @ x[j]), 9), ids[j]) for j in range(len(ids)) if j != k)[:5]
            hits += len({j for _, j in scores} & {j for j, _ in by_query[i]})
            total += 5
            assert by_query[i] == sorted(by_query[i], key=lambda p: (-p[1], p[0]))
    assert hits >= 0.9 * total


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(empty).count() == 0
    assert nearest_vectors(empty, F.lit(True)).count() == 0
