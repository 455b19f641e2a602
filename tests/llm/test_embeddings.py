"""Embedding operators against brute force in numpy, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kestrel.llm import embedding_dedup as dedup
from kestrel.llm import whitening


def near_copies(rng, count, size, noise):
    """Random vectors, each with a few near copies."""
    base = rng.standard_normal((count, size))
    return np.repeat(base, 4, axis=0) + noise * rng.standard_normal((4 * count, size)) * np.abs(base).mean()


def brute_force(vectors, labels, threshold):
    units = np.array([np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)) for v in vectors])
    linked = (units @ units.T >= threshold) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    least = np.arange(len(units))
    while True:
        smaller = np.minimum(least, np.where(linked, least, len(units)).min(axis=1))
        if (smaller == least).all():
            return linked.sum(axis=1), least
        least = smaller


def test_codes_lose_no_link_and_tables_count_once():
    rng = np.random.default_rng(1)
    vectors = near_copies(rng, 150, 24, 0.12).astype(np.float32)
    units = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    codes, factors, keys = dedup.encode(units, 3, 6)
    wanted, _ = brute_force(vectors, [0] * len(vectors), dedup.THRESHOLD)
    copies, everyone = np.ones(len(units), np.int64), np.arange(len(units))
    whole, _ = dedup.link_vectors(units, codes, factors, keys[:, :0], copies, everyone, everyone, dedup.THRESHOLD)
    assert (whole == wanted).all() and wanted.sum() > 100
    found = np.zeros(len(units), np.int64)
    for table in range(keys.shape[1]):
        for key in np.unique(keys[:, table]):
            members = np.flatnonzero(keys[:, table] == key)
            found += dedup.link_vectors(units, codes, factors, keys[:, :table], copies, members, members, dedup.THRESHOLD)[0]
    met = (keys[:, None] == keys[None]).any(axis=2) & (units @ units.T >= dedup.THRESHOLD)
    assert (found == met.sum(axis=1) - 1).all()


def test_group_tables_keep_the_chance_of_a_miss():
    agree = 1 - math.acos(dedup.THRESHOLD) / math.pi
    assert dedup.group_tables(dedup.COMPARED, dedup.THRESHOLD) == (0, 1)
    for n in (10 ** 5, 10 ** 7, 10 ** 9):
        bits, tables = dedup.group_tables(n, dedup.THRESHOLD)
        assert (1 - agree ** bits) ** tables <= dedup.MISSED and tables * n <= dedup.COMPARED << bits


@pytest.mark.parametrize("compared, chunk", [(dedup.COMPARED, dedup.CHUNK), (64, 16)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, compared, chunk):
    monkeypatch.setattr(dedup, "COMPARED", compared)
    monkeypatch.setattr(dedup, "CHUNK", chunk)
    monkeypatch.setattr(dedup, "MISSED", 1e-9)
    rng = np.random.default_rng(2)
    vectors = near_copies(rng, 60, 16, 0.1).astype(np.float32).tolist()
    vectors += [vectors[0]] * 5 + [vectors[7]] * 2
    labels = [int(i % 5 == 0) for i in range(240)] + [0, 0, 0, 1, 1, 0, 1]
    links, least = brute_force(vectors, labels, dedup.THRESHOLD)
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [math.nan] + [1.0] * 15, 0), (1003, [None] + [1.0] * 15, 0),
           (1004, vectors[0], None), (1005, [], 0), (1006, vectors[0][:8], 0), (1007, [math.inf] * 16, 0), (None, vectors[0], 0)]
    rows = [(i, vector, label, 7) for i, (vector, label) in enumerate(zip(vectors, labels))] + [(*row, 7) for row in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int").repartition(3)
    got = {row["vec_id"]: row for row in dedup.find_near_vectors(table).collect()}
    for i in range(len(vectors)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links[i], least[i], least[i] == i), i
    assert all(got[row[0]]["n_links"] == 0 and got[row[0]]["component_id"] == row[0] for row in odd)
    assert dedup.find_near_vectors(table.where("false")).count() == 0


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((500, 12)) * np.arange(1, 13)).astype(np.float32)
    rows = [(i, vector, 3) for i, vector in enumerate(vectors.tolist())]
    rows += [(600, None, 3), (601, [None] * 12, 3), (602, [math.nan] * 12, 3), (603, [math.inf] * 12, 3), (604, [1.0], 3), (605, [], 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, entries int").repartition(5)
    result, fit = whitening.whiten(whitening.fixed_point(table))
    got = {row["vec_id"]: row for row in result.collect()}
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    assert set(got) == set(range(500)) and fit.n == 500 and fit.sums == x.sum(axis=0).astype(int).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[i]["whitened"] for i in range(500)])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-8)
    assert np.allclose(fit.variances, values[::-1][:8]) and math.isclose(fit.total, values.sum())
    assert whitening.identity_error(result, list(range(8))) < 1e-9


def test_whitening_without_rows_or_spread(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    result, fit = whitening.whiten(whitening.fixed_point(nothing))
    assert result.count() == 0 and fit.n == 0
    alike = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], nothing.schema)
    result, _ = whitening.whiten(whitening.fixed_point(alike))
    assert [row["whitened"] for row in result.collect()] == [[None, None]] * 2
