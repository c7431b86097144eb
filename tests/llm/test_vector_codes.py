"""Vector codes against a full search in plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest

from cohortflow.llm.vector_codes import (
    Tree, codebook_digest, encode_vectors, nearest_entries, squared_distances, vector_codes,
)


def by_full_search(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            mine = {}
            for i in cut:
                mine.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(mine[k]) for c in zip(*mine[k])] if k in mine else e
                        for k, e in enumerate(books[p])]
    found = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize("spread", [3, 0.004])   # the second has many equal parts
def test_codes_equal_a_full_search(spark, spread):
    rng = random.Random(7)
    rows = [(i, [rng.uniform(-spread, spread) for _ in range(8)]) for i in rng.sample(range(9000), 400)]
    odd = [(9001, None), (9002, [None] * 8), (9003, [math.nan] * 8), (9004, [math.inf] * 8), (9005, [0.0] * 7 + [None])]
    df = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows + odd],
                               "vec_id long, embedding array<double>, label int, code string").repartition(5)
    encoded, books = encode_vectors(df, entries=60, rounds=3)
    expected, digest = by_full_search(rows, 4, 60, 3)
    assert {r.id: (bytes(r.code), r.error) for r in encoded.collect()} == expected
    assert codebook_digest(books) == digest


def test_tree_search_is_exact_for_large_numbers_and_copies():
    rng = np.random.default_rng(3)
    for most in (3, 1 << 25):
        book = np.repeat(rng.integers(-most, most, (100, 5)), 2, axis=0)
        queries = np.concatenate([rng.integers(-most, most, (500, 5)), book])
        full = squared_distances(queries, book)
        found, best = nearest_entries(book, Tree.of(book, np.arange(len(book))), queries)
        assert (found == full.argmin(1)).all() and (best == full.min(1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = encode_vectors(spark.createDataFrame([(1, None, 1)], schema))
    assert none[0].count() == 0 and none[1] is None
    two, books = encode_vectors(spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None)], schema))
    assert [(bytes(r.code), r.error) for r in two.collect()] == [(bytes(4), 0)] * 2 and books.shape == (4, 2, 1)
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(spark.createDataFrame([(1, [0.5] * 3, None)], schema))


def test_errors_add_up_by_label(spark, data_root):
    rows = vector_codes(spark, f"{data_root}/odd").collect()
    sums = {}
    for r in rows:
        assert len(r.code) == 8
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in rows) and len({r.codebooks_sha256 for r in rows}) == 1
