from __future__ import annotations

import numpy as np

from gridstats.llm.embedding_dedup import cluster_embeddings, spherical_kmeans
from tests.llm.corpus import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_embeddings_df(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(3)


def reference_edges(vectors, labels):
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_kmeans_finds_well_separated_clusters():
    rng = np.random.default_rng(0)
    vectors = l2_normalise(
        np.repeat([[1.0, 0, 0], [0, 1.0, 0]], 50, axis=0)
        + rng.normal(0, 0.05, (100, 3))
    )
    centroids = spherical_kmeans(vectors, 2, seed=0)
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
    assert (centroids.max(axis=0)[:2] > 0.99).all()


def test_dense_cluster_spanning_cells_and_blocks_matches_brute_force(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    dense_cluster = np.ones(8) + rng.normal(0, 0.3, (600, 8))
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:1].repeat(200, axis=0),
            rng.normal(size=(300, 8)),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    result_df = cluster_embeddings(
        embeddings_df, within="label", probes=3, cell_rows=1000, block_rows=550
    )
    adjacency = reference_edges(vectors, labels)
    component_ids = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_recall_of_near_threshold_pairs_with_100_cells(spark):
    rng = np.random.default_rng(2)
    anchors, orthogonal = l2_normalise(rng.normal(size=(2, 1500, 64)))
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.where(np.arange(1500) < 1200, 0.931, 0.929)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    labels = np.zeros(len(vectors), int)
    result_rows = sorted(
        cluster_embeddings(
            make_embeddings_df(spark, vectors, labels), cell_rows=120
        ).collect()
    )
    actual_degrees = np.array([row.n_links for row in result_rows])
    expected_degrees = reference_edges(vectors, labels).sum(axis=1)
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.97


def test_handles_edge_case_vectors(spark):
    inf, nan = float("inf"), float("nan")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1e300, 1e300], 1),
        (30, [1e-300, 1e-300], 1),
        (30, [1e-300, 1e-300], 1),
    ]
    rows += [(None, [2.0, 2.1], 1), (32, [1.0, 1.0], 2), (33, [-1.0, -1.0], 1)]
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [(31, 3, 30, False), *[(30, 3, 30, True)] * 2, (None, 3, 30, False)]
    expected += [(32, 0, 32, True), (33, 0, 33, True), *singletons]
    actual = cluster_embeddings(embeddings_df, within="label").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], SCHEMA), within="label").count()
        == 0
    )
