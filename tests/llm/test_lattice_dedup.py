import math

import numpy as np
import pytest

from stowage.llm import lattice_dedup
from stowage.llm.lattice_dedup import lattice_cells, linked_embeddings, linked_embeddings_job
from stowage.session import read_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, reachable):
    ids = [r[0] for r in rows]
    unit = np.array([r[1] for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    component = reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    return {i: (int(n), component[i], component[i] == i) for i, n in zip(ids, linked.sum(axis=1))}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_cells_are_nearest_lattice_points():
    x = np.random.default_rng(1).normal(size=(50, 8))
    whole, half = lattice_cells(x)
    assert (whole % 2 == 0).all() and (half % 2 == 1).all()
    assert ((whole.sum(axis=1) % 4 == 0) & (half.sum(axis=1) % 4 == 0)).all()
    nearest = np.minimum(np.linalg.norm(whole / 2 - x, axis=1), np.linalg.norm(half / 2 - x, axis=1))
    assert nearest.max() <= 1 + 1e-9  # the covering radius of E8


@pytest.mark.parametrize("block", [16, 1024])
def test_noisy_copies_match_brute_force(spark, reachable, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    rows = []
    for centre in draw.normal(size=(8, 32)):
        for _ in range(40):
            vector = centre + draw.normal(size=32) * draw.uniform(0, 0.15)
            rows.append((len(rows), [float(np.float32(v)) for v in vector], int(draw.integers(2))))
    rows += [(len(rows) + i, rows[5][1], rows[5][2]) for i in range(30)]
    assert result(linked_embeddings(spark.createDataFrame(rows, SCHEMA))) == expected(rows, reachable)


def test_pairs_of_short_vectors_match_brute_force(spark, reachable):
    draw, rows = np.random.default_rng(4), []
    for vector in draw.normal(size=(100, 6)):
        near = vector + draw.normal(size=6) * np.linalg.norm(vector) * 0.06
        rows += [(len(rows) + i, [float(np.float32(x)) for x in v], 1) for i, v in enumerate((vector, near))]
    assert result(linked_embeddings(spark.createDataFrame(rows, SCHEMA))) == expected(rows, reachable)


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1),
        (6, [0.0, 0.0], 1), (7, [1.0, None], 1), (8, [1.0, math.nan], 1), (9, [math.inf, 0.0], 1), (10, [], 1),
        (11, [1.0, 0.0, 0.0], 1), (12, [1.0, 0.0], 1), (None, [1.0, 0.0], 1),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", component string")
    found = result(linked_embeddings(df))
    assert len(found) == len(rows)
    assert found[1] == (2, 1, True) and found[2] == (2, 1, False) and found[12] == (2, 1, False)
    assert all(found[i] == (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11))
    assert found[None] == (0, None, True)
    assert linked_embeddings(df.limit(0)).count() == 0


def test_all_embeddings_match_brute_force(spark, data_root, reachable):
    data_dir = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert result(linked_embeddings_job(spark, data_dir)) == expected(rows, reachable)
