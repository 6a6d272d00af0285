"""Test the quantised cosine similarity join against a brute-force, double-precision reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col
from slotcast.llm.embedding_dedup import (
    QuantisedVectors,
    choose_tile_rows,
    near_duplicates,
)
from tests.llm.support import find_connected_components, add_conflicting_columns
from tests.support import table, collect_tuples


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def compute_expected_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = (compute_cosine_similarities(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def generate_near_threshold_vectors(rng, n_vectors: int, n_dims: int) -> np.ndarray:
    centroids = rng.standard_cauchy((3, n_dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(0, 0.23 / n_dims**0.5, (n_vectors, n_dims))
    return (centroids[rng.integers(3, size=n_vectors)] + noise) * rng.uniform(
        0.1, 9, (n_vectors, 1)
    )


@pytest.mark.parametrize("n_values", [2, 64, 1100])
def test_error_bound_has_no_false_negatives_and_prunes_distant_pairs(n_values):
    vectors = generate_near_threshold_vectors(np.random.default_rng(1), 400, n_values)
    quantised = QuantisedVectors.of(vectors)
    is_candidate = np.zeros((400, 400), bool)
    for pairs in quantised.candidates(QuantisedVectors.of(vectors), 0.95):
        is_candidate[pairs] = True
    assert quantised.codes.dtype == np.int8
    assert is_candidate[compute_cosine_similarities(vectors) >= 0.95].all()
    assert not is_candidate[compute_cosine_similarities(vectors) < 0.75].any()


def test_multi_panel_tile_emits_each_pair_once():
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(4500, 64))
    permutation = rng.permutation(9000)
    vectors = np.vstack([originals, originals + rng.normal(0, 0.1, originals.shape)])[
        permutation
    ]
    expected_pairs = sorted(
        map(sorted, np.argsort(permutation).reshape(2, -1).T.tolist())
    )
    tile = QuantisedVectors.of(vectors)
    tile_copy = QuantisedVectors.of(vectors)

    def get_candidate_pairs(other: QuantisedVectors) -> list[list[int]]:
        return sorted(
            np.vstack([*map(np.column_stack, tile.candidates(other, 0.95))]).tolist()
        )

    assert get_candidate_pairs(tile) == expected_pairs
    assert [
        pair for pair in get_candidate_pairs(tile_copy) if pair[0] < pair[1]
    ] == expected_pairs


def test_tile_size_scales_with_vector_count_up_to_task_limit(spark):
    shapes = [(100, 64), (60_000, 64), (300_000, 64), (10**9, 64), (10**9, 4000)]
    tile_rows = choose_tile_rows(col("n_vectors"), col("n_values"), n_cores=6)
    result = table(spark, "n_vectors bigint, n_values bigint", shapes).withColumn(
        "rows", tile_rows
    )
    assert [n_rows for *_, n_rows in collect_tuples(result)] == [
        2048,
        10_000,
        50_000,
        93_750,
        1500,
    ]


@pytest.mark.parametrize("tile_rows", [40, 8192])
def test_matches_and_groups_are_independent_of_tile_size(
    spark, nothing_fits_broadcast, tile_rows
):
    rng = np.random.default_rng(2)
    angles = np.arange(9) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    clustered = generate_near_threshold_vectors(rng, 150, 16)
    vectors = rng.permutation(
        np.vstack([clustered, clustered[[0] * 100], chain, rng.normal(size=(40, 16))])
    )

    result = near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), tile_rows=tile_rows
    )

    assert collect_tuples(result) == compute_expected_groups(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    extreme_scale_rows = [
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
    ]
    inconsistent_rows = [
        (20, [3.0, 4.0]),
        (21, None),
        (None, [3.0, 4.0]),
        (30, [3.0, 4.0, 0.0]),
    ]
    threshold_rows = [(40, [-5.0, 0.0]), (41, [-4.0, 3.0])]

    rows = [
        *enumerate(invalid_vectors),
        *extreme_scale_rows,
        *inconsistent_rows,
        *threshold_rows,
    ]
    assert collect_tuples(
        near_duplicates(make_embeddings_df(spark, rows), threshold=0.8)
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
        *[(30, 0, 30, True), (40, 1, 40, True), (41, 1, 40, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(near_duplicates(make_embeddings_df(spark, [])))
