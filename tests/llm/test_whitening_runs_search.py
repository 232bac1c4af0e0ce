"""Whitening, periodic runs and approximate search against brute-force versions. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens.llm.jobs import approximate_neighbours
from courierlens.llm.one_bit_search import nearest_products
from courierlens.llm.periodic_runs import collapse_runs, find_runs
from courierlens.llm.whitening import bidiagonalise, whiten


def _brute_runs(words, least):
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            first = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            part = words[first:at + q]
            if len(part) >= max(least, 3 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append([first, len(part), q])
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_all_periods():
    rng = np.random.default_rng(1)
    for _ in range(400):
        words = []
        for _ in range(rng.integers(1, 6)):
            root = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 30)).astype(np.uint8).tobytes()
            words += [bytes([c]) for c in (root * 99)[:rng.integers(1, 100)]]
        for least in (12, 24):
            assert find_runs(words, least).tolist() == _brute_runs(words, least)


def test_collapsed_texts(spark):
    song = "oh la la la " * 10
    rows = [(1, f"Start. {song}end"), (1, "one  two\nthree"), (None, None), (2, " "), (3, "x " * 100_000), (4, "A a " * 12)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_words string")
    got = {r.n_words: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[42].runs] == [(1, 40, 4)] and got[42].text == "Start. oh la la la end"
    assert (got[3].runs, got[3].text) == ([], "one two three")
    assert (got[0].runs, got[0].text) == ([], "")
    assert [tuple(r) for r in got[100_000].runs] == [(0, 100_000, 1)] and got[100_000].text == "x"
    assert got[24].text == "A a"
    assert collapse_runs(docs).count() == 6 and collapse_runs(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(("spread", "count"), [
    (np.ones(30), 8), (10.0 ** -np.linspace(0, 3, 60), 5), (np.r_[np.ones(4), np.zeros(20)], 8),
    (np.r_[np.full(3, 9.0), np.full(3, 7.0), np.full(200, 3.0)], 5)])
def test_singular_values_and_vectors(spread, count):
    for rows in (np.random.default_rng(2).standard_normal((2000, len(spread))), np.vstack([np.eye(len(spread)), -np.eye(len(spread))])):
        x = rows * spread

        def products(q, x=x):
            return x.T @ (x @ q), float((x @ q) @ (x @ q))

        values, axes = bidiagonalise(products, len(spread), count)
        assert values == pytest.approx(np.linalg.svd(x, compute_uv=False)[:count], abs=1e-9 * values[0])
        assert np.linalg.norm(x @ axes, axis=0) == pytest.approx(values, abs=1e-9 * values[0])
        assert axes.T @ axes == pytest.approx(np.eye(count), abs=1e-9)


def test_whitening_odd_rows(spark):
    rows = [(1, [0, 0]), (2, [4, 0]), (2, [4, 0]), (None, [8, 0]), (3, None), (4, []), (5, [1, None]), (6, [1])]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, vector array<long>, n int")
    got = whiten(frame).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 6), r.explained) for r in got) == [
        (0, 1, 3, 144, 1.224745, 1), (1, 1, 3, 144, 1.224745, 1), (2, 1, 3, 0, 0, 1), (2, 1, 3, 0, 0, 1)]
    assert whiten(frame.where("vec_id = 2")).isEmpty() and whiten(frame.limit(0)).isEmpty()


def test_approximate_neighbours_recall_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(6)
    made = rng.standard_normal((5000, 48)) * rng.uniform(0.5, 2, (5000, 1))
    made[100:400] = made[20]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0, None], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate([*made.tolist(), *odd])], "vec_id long, embedding array<double>")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {}
    for r in approximate_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 5000, 20))
    scores, hits = made @ made.T, 0
    for q, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, 21)) and q not in {i for _, i, _ in found}
        assert [s for _, _, s in found] == pytest.approx([scores[q, i] for _, i, _ in found], rel=1e-12)
        best = [i for i in np.lexsort((np.arange(5000), -scores[q].round(9))) if i != q][:20]
        hits += len(set(best) & {i for _, i, _ in found})
    assert hits >= 0.98 * 20 * len(got)
    few = nearest_products(frame.where("vec_id < 3 or vec_id >= 5000"), F.col("vec_id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]
    assert nearest_products(frame.limit(0), F.col("vec_id") == 0).isEmpty()
