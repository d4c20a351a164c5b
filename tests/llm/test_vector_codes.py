"""Vector codes against a plain version of the same rounds. All vectors are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from creditlab.llm import vector_codes as V

NAN = float("nan")
SCHEMA = "vec_id long, embedding array<double>, label int, codes string, error string"  # the last names clash with the result's


def made_up_rows(length=16):
    random = np.random.default_rng(2)
    centres = random.normal(size=(25, length))
    rows = [(int(i), (centres[i % 25] + random.normal(size=length) * (0.02 if i % 3 else 0.5)).tolist(), [0, 1, None][i % 3], "x", None)
            for i in random.permutation(700)]
    odd = [None, [], [0.0] * length, [NAN] * length, [float("inf")] * length, [None] * length, [1.0, 2.0]]
    ties = [(900 + i, [0.5] * (length // 2) + [-0.5] * (length // 2), 7, None, None) for i in range(6)]
    return rows + ties + [ties[0]] + [(800 + i, v, 3, None, None) for i, v in enumerate(odd)]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Ids, codes, errors and codebooks by measuring every distance in every round."""
    length = len(rows[0][1])
    usable = sorted((i, v) for i, v, *_ in rows if v is not None and len(v) == length and all(x is not None and np.isfinite(x) for x in v))
    points = np.floor(np.array([v for _, v in usable]) * 4096).astype(np.int64)
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    near = lambda: np.stack([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = near()
        for p in range(parts):
            for k in set(codes[:, p].tolist()):
                members = points[codes[:, p] == k, p]
                books[p, k] = [sum(column) // len(members) for column in members.T.tolist()]
    codes = near()
    error = [int(sum(((points[i, p] - books[p, c]) ** 2).sum() for p, c in enumerate(codes[i]))) for i in range(len(points))]
    return [i for i, _ in usable], codes, error, books


def test_codes_equal_those_without_bounds(spark):
    rows = made_up_rows()
    ids, codes, error, books = plain_codes(rows)
    found, codebooks = V.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert codebooks.tolist() == books.tolist()
    assert sorted((r.vec_id, r.codes, r.error) for r in found.collect()) == sorted(zip(ids, codes.tolist(), error))


def test_query_sums_errors_by_label(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    ids, codes, error, books = plain_codes(rows)
    label = {i: k for i, _, k, *_ in rows}
    want = sorted((i, "".join(f"{c:02x}" for c in code), e, sum(x for j, x in zip(ids, error) if label[j] == label[i]),
                   sha256(",".join(map(str, books.ravel())).encode()).hexdigest()) for i, code, e in zip(ids, codes, error))
    assert sorted(map(tuple, V.compressed_embeddings(spark, str(tmp_path)).collect())) == want


@pytest.mark.parametrize("stored", [1, 2, 5, 16])
def test_bounds_never_hide_a_nearer_entry(stored):
    random = np.random.default_rng(stored)
    points = random.integers(-40, 40, (3000, 2))
    book = random.integers(-40, 40, (16, 2))
    near, needed = V.measured(points, book, stored), []
    for _ in range(12):
        moved = book + random.integers(-2, 3, book.shape)
        near, doubt = V.reassigned(points, moved, V.roots(((moved - book) ** 2).sum(1)) + 1, near)
        book = moved
        assert (near.entries[:, 0] == V.squared(points, book[None]).argmin(1)).all()
        needed.append((doubt == 0).mean())
    assert max(needed) > 0.1  # many points were not measured again


def test_few_or_no_vectors(spark):
    few = [(i, [float(i), 1.0, 2.0], 1, None, None) for i in range(3)]  # a length that the parts don't divide
    found, codebooks = V.compress_vectors(spark.createDataFrame(few, SCHEMA))
    assert codebooks.shape == (8, 3, 1) and {r.error for r in found.collect()} == {0}
    one, _ = V.compress_vectors(spark.createDataFrame(few[:1], SCHEMA))
    assert [(r.vec_id, r.codes) for r in one.collect()] == [(0, [0] * 8)]
    none, _ = V.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0
