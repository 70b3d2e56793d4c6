import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from fraudlens.llm import embedding_duplicates
from fraudlens.llm.embedding_duplicates import PivotPartitioner, link_embeddings
from tests.llm.corpus import find_connected_components
from tests.support import INF, NAN, assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def run_link_embeddings(spark, rows, threshold=0.9, schema=VECTOR_SCHEMA):
    return link_embeddings(create_df(spark, rows, schema), threshold).drop("embedding")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.995), (6, 0.9), (32, 0.9)])
def test_links_match_all_pairs_comparison(spark, monkeypatch, length, threshold):
    monkeypatch.setattr(embedding_duplicates, "TILE_RESIDENTS", 25)
    monkeypatch.setattr(embedding_duplicates, "TILE_VISITORS", 40)
    monkeypatch.setattr(embedding_duplicates, "SLAB", 16)
    monkeypatch.setattr(embedding_duplicates, "COSINES_AT_ONCE", 400)
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(300, length))
    cluster = base_vectors[0] + np.linspace(0.01, 0.4, 150)[:, None] * rng.normal(
        size=(150, length)
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            base_vectors[:20],
            base_vectors[:5],
            3 * base_vectors[30:40],
        ]
    ).astype(np.float32)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= threshold
    )
    component_ids = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    rows = list(enumerate(vectors.tolist()))
    assert_same_rows(
        run_link_embeddings(
            spark, rows, threshold, "vec_id bigint, embedding array<float>"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("noise", "is_core", "visits_each"), [(0.01, True, 0), (0.09, False, 2)]
)
def test_loose_clusters_probe_only_their_own_cells_and_tight_clusters_probe_none(
    noise, is_core, visits_each
):
    centres = np.repeat(np.eye(8), 10, axis=0)
    partitioner = PivotPartitioner(centres, np.sqrt(0.2))
    cell_ids, probes = partitioner.place(
        centres
        + noise * np.random.default_rng(0).choice([-1, 1], (80, 8)) * (centres == 0)
    )
    assert list(cell_ids % 8) == list(np.repeat(range(8), 10))
    assert set(partitioner.is_core[cell_ids]) == {is_core}
    assert probes.sum() == visits_each * len(centres)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    coordinates = [lit(1.0), *(xxhash64("id", lit(n)) / 2.0**70 for n in range(7))]
    vectors_df = spark.range(200_000).select(
        col("id").alias("vec_id"), array(*coordinates).alias("embedding")
    )
    assert_same_rows(
        link_embeddings(vectors_df).groupBy("n_links", "component_id").count(),
        [(199_999, 0, 200_000)],
    )


def test_invalid_vectors_and_mismatched_dimensions_are_not_linked(spark, either_scale):
    unlinked_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, -0.0],
        [1, None],
        [1, NAN],
        [1, NAN],
        [INF, 1],
        [1, 1, 1, 1],
    ]
    rows = list(enumerate(unlinked_vectors)) + [
        (20, [1, 1]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(30, [1, 1, 1]), (30, [1, 1, 1]), (None, [2, 2, 2]), (None, [1, -1, 0])]
    expected = [(n, 0, n, True) for n in range(len(unlinked_vectors))] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, True),
    ]
    assert_same_rows(run_link_embeddings(spark, rows), expected)


def test_threshold_is_inclusive_and_uses_double_precision(spark):
    rows = [(0, [1, 0, 0, 0]), (1, [9, 3, 3, 1]), (2, [9, -3, -3, -1.0000000001])]
    assert_same_rows(
        run_link_embeddings(spark, rows),
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)],
    )
