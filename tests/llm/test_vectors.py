"""Vector codes against plain k-means over all pairs."""

import numpy as np
import pytest

from gridframe.llm import vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    points = np.stack(np.split(np.floor(vectors.astype(float) * 1024).astype(int), parts, axis=1))
    books = points[:, :entries].copy()
    for last in [False] * rounds + [True]:
        distances = np.square(points[:, :, None] - books[:, None]).sum(3)
        nearest = distances.argmin(2)
        if last:
            return nearest.T, distances.min(2).sum(0), books
        for part in range(parts):
            for entry in set(nearest[part]):
                books[part, entry] = points[part, nearest[part] == entry].sum(0) // (nearest[part] == entry).sum()


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (12, 8))
    vectors = centres[rng.integers(0, 12, 1_500)] + rng.normal(0, 0.02, (1_500, 8))
    vectors[300:700] = vectors[5]  # a large group of equal vectors
    vectors[3] = vectors[4]  # equal entries at the start
    return np.round(vectors, 2).astype(np.float32)


def test_codes_equal_plain_k_means(spark, clustered):
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(clustered)]
    # Made up for the test: vectors that must be dropped.
    rows += [(-1, None, "x"), (-2, [1.0] * 7 + [None], "x"), (-3, [float("nan")] * 8, "x"), (-4, [float("-inf")] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(3)
    found, books = vector_codes.compress_vectors(table.drop("code"), ["vec_id"], parts=4, entries=32)
    codes, errors, plain_books = plain_codes(clustered, 4, 32, 4)
    assert (books == plain_books).all()
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {
        i: (bytes(codes[i].tolist()).hex(), errors[i]) for i in range(len(clustered))
    }


def test_balls_are_settled_as_a_whole(clustered):
    points = vector_codes.whole_numbers(clustered)
    order, balls = vector_codes.metric_tree(points)
    assert sorted(order.tolist()) == list(range(len(points)))
    entries = np.unique(points, axis=0)[::60]
    owned = list(vector_codes.owned_stretches(points[order], balls, entries))
    assert sum(ball["size"] for ball, _ in owned) == len(points)
    whole = sum(ball["size"] for ball, owners in owned if len(owners) == 1)
    assert whole > len(points) / 2
    assert (entries[vector_codes.tree_codes(points[order], balls, entries)] - points[order]).shape == points.shape


def test_large_components_stay_exact():
    points = np.array([[2**27, 0], [2**27 + 1, 0]])
    assert vector_codes.squared_distances(points, points).tolist() == [[0, 1], [1, 0]]
    with pytest.raises(ValueError, match="too large"):
        vector_codes.whole_numbers(np.array([[1e30]]))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame([(2, [0.0, 1.0], None), (1, [0.0, 1.0], 3), (5, [-0.0001, 2.0], 3)], schema)
    found, books = vector_codes.compress_vectors(table, ["vec_id", "label"], parts=2)
    assert books.shape == (2, 3, 1) and books[:, :, 0].tolist() == [[0, 0, -1], [1024, 1024, 2048]]
    assert {(r.vec_id, r.label, r.code, r.error) for r in found.collect()} == {(1, 3, "0000", 0), (2, None, "0000", 0), (5, 3, "0202", 0)}
    empty, books = vector_codes.compress_vectors(table.where("vec_id > 9"), ["vec_id"])
    assert empty.collect() == [] and books.size == 0
    ragged = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0], 1)], schema).coalesce(1)
    with pytest.raises(Exception, match="one length"):
        vector_codes.compress_vectors(ragged, ["vec_id"], parts=1)


def test_label_errors_add_up(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.1, 8).tolist() if i % 50 else None, i % 3 or None) for i in range(900)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch).collect()
    assert len(found) == 882 and len({r.codebooks_sha256 for r in found}) == 1
    for rest in range(3):
        group = [r for r in found if r.vec_id % 3 == rest]
        assert {r.label_error for r in group} == {sum(r.error for r in group)}
