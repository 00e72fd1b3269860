"""Vector codes against a plain version that compares every part with every entry in every round."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from trifold.llm import jobs
from trifold.llm.vector_codes import compress, restored

SCHEMA = "vec_id bigint, embedding array<float>, label int, entries string, distances int"


def made_up_vectors(n: int, width: int = 8, steps: int = 6) -> list[tuple]:
    """Vectors on a coarse grid, so that many distances tie, with copies and unusable ones."""
    rng = random.Random(3)
    rows = [(i * 2, [rng.randint(-steps, steps) / 8 + 1 / 4096 for _ in range(width)], rng.choice([None, 0, 1, 2]), "x", 1) for i in range(n)]
    rows += [(10**6 + i, rows[7][1], 1, "x", 1) for i in range(40)]
    broken = [None, [], [0.5] * (width - 1) + [None], [0.5] * (width - 1) + [math.nan], [math.inf] * width, [0.5] * (width + 1)]
    return rows + [(2 * i + 1, vector, 1, "x", 1) for i, vector in enumerate(broken)] + [(None, [0.5] * width, 1, "x", 1)]


def plain_codes(rows: list[tuple], entries: int, rounds: int = 4, parts: int = 4) -> tuple[dict, list]:
    width = len(rows[0][1])
    good = {i: v for i, v, *_ in rows if i is not None and v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    step = width // parts
    cut = {i: [tuple(math.floor(1024 * x) for x in v[p * step : (p + 1) * step]) for p in range(parts)] for i, v in good.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign() -> dict:
        return {
            i: [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)) for x, book in zip(xs, books)]
            for i, xs in cut.items()
        }

    for _ in range(rounds):
        found = assign()
        for p, book in enumerate(books):
            for k in range(len(book)):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    book[k] = tuple(sum(column) // len(own) for column in zip(*own))
    return {i: ([k for _, k in x], sum(d for d, _ in x)) for i, x in assign().items()}, books


@pytest.mark.parametrize("n,entries", [(300, 16), (60, 256), (300, 3)])
def test_codes_equal_the_plain_version(spark, n, entries):
    rows = made_up_vectors(n)
    encoded, codebook = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    expected, books = plain_codes(rows, entries)
    assert {r.vec_id: (r.entries, r.error) for r in encoded.collect()} == expected
    assert [[tuple(e) for e in book] for book in codebook.tolist()] == books


def test_restored_vectors_are_near_the_originals(spark):
    vectors = spark.createDataFrame(made_up_vectors(300), SCHEMA)
    encoded, codebook = compress(vectors, entries=64)
    rows = restored(encoded, codebook).withColumnRenamed("embedding", "near").join(vectors, "vec_id").join(encoded.select("vec_id", "error"), "vec_id").collect()
    assert len(rows) == 340
    for r in rows:
        distance = math.dist(r.near, r.embedding)
        assert abs(distance - math.sqrt(r.error) / 1024) < 8**0.5 / 1024


def test_repeated_rows_count_and_are_returned_each_time(spark):
    rows = made_up_vectors(50)[:50]
    encoded, _ = compress(spark.createDataFrame(rows + rows[:10], SCHEMA), entries=16)
    assert encoded.count() == 60 and encoded.distinct().count() == 50


def test_no_vectors_and_vectors_that_do_not_fit(spark):
    encoded, codebook = compress(spark.createDataFrame([], SCHEMA))
    assert encoded.collect() == [] and codebook.shape == (4, 0, 0)
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [0.5] * 6, 1, "x", 1)], SCHEMA))
    with pytest.raises(ValueError, match="too large"):
        compress(spark.createDataFrame([(1, [1e9] * 8, 1, "x", 1)], SCHEMA))


def test_compressed_vectors_job(spark, scratch_dir):
    rows = made_up_vectors(280)
    root = f"{scratch_dir}/vectors"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/embeddings.parquet")
    expected, books = plain_codes(rows, 256)
    labels = {r[0]: r[2] for r in rows}
    errors = {x: sum(e for i, (_, e) in expected.items() if labels[i] == x) for x in (None, 0, 1, 2)}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {tuple(r) for r in jobs.compressed_vectors(spark, root).collect()}
    assert found == {(i, "".join(f"{k:02x}" for k in codes), e, errors[labels[i]], digest) for i, (codes, e) in expected.items()}
