import numpy as np
import pytest

from incidentflow.llm import embedding_dedup


@pytest.mark.parametrize("cell", [8192, 16])  # whole labels, or labels cut into chunks
def test_links_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    near = centre + rng.normal(size=(60, 24)) * 0.12
    vectors = [*near, *rng.normal(size=(60, 24)), near[0], near[0] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [], 0),
           (905, [1.0, None], 0), (906, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}

    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in x:
        root = np.minimum(root, np.where(linked, root, len(x)).min(1))
    assert linked.sum() > 100
    assert [(got[i].n_links, got[i].component_id) for i in range(len(x))] == list(zip(linked.sum(1), root))
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found_in_large_labels(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 256)
    rng = np.random.default_rng(3)
    one, off = rng.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    off -= (off * one).sum(1)[:, None] * one
    other = 0.98001 * one + (1 - 0.98001 ** 2) ** 0.5 * off / np.linalg.norm(off, axis=1)[:, None]
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*one, *other])]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == [(i, 1, i % 2000) for i in range(4000)]


def test_rows_that_repeat_a_vec_id_share_their_links(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.01], 0), (2, [1.0, 0.02], 0), (3, [0.0, 1.0], 0)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
