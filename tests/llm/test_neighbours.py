"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from pingloom.llm import neighbours
from pingloom.llm.neighbours import build_index, nearest_neighbours
from pingloom.llm.queries import embedding_neighbours
from pingloom.llm.vector_codes import (
    IvfCells,
    Quantiser,
    estimate_cosines,
    fit_centres,
    find_nearest_centres,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns
from tests.made_up import read_table_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def compute_recall(results, vectors):
    """Validate each row's rank and distance, then return recall@10."""
    hits = 0
    for query_id in {row[0] for row in results}:
        distances = {
            vec_id: math.dist(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        top_k = sorted(row for row in results if row[0] == query_id)
        assert [row[1] for row in top_k] == list(range(1, 11))
        assert [row[3] for row in top_k] == pytest.approx(
            sorted(distances[row[2]] for row in top_k), rel=1e-12
        )
        hits += len(
            {row[2] for row in top_k} & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / len(results)


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    vectors = np.random.default_rng(1).normal(size=(4001, 200))
    quantiser = Quantiser.around(np.zeros(200), seed=2)
    codes, _, alignments = quantiser.encode(vectors[1:])
    directions, _ = quantiser.directions(vectors)
    estimates, errors = estimate_cosines(codes, alignments, directions[0])
    residuals = estimates - directions[1:] @ directions[0]
    assert codes.shape == (4000, 4) and abs(residuals.mean()) < 0.003
    assert 0.98 < np.mean(abs(residuals) <= 2.5 * errors) < 1


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    actual = embedding_neighbours(spark, sample_dir).collect()
    assert {row.query_id for row in actual} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert compute_recall(actual, vectors) >= 0.95


def test_recall_with_many_blocks_and_a_dense_cluster(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(size=(600, 20)), 5 + rng.normal(size=(300, 20)) / 1000]
    )
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    actual = nearest_neighbours(
        build_index(vectors, block_components=3000), vectors.filter("vec_id % 4 = 0")
    )
    assert compute_recall(actual.collect(), dict(enumerate(points))) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors = add_conflicting_columns(
        make_vectors_df(
            spark, [*valid, *enumerate(edge_cases, start=10), (None, [1.0, 1.0])]
        )
    )
    actual = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 2 OR vec_id >= 10")
    )
    assert_same_rows(actual.collect(), [(2, 1, 1, 0.0), (2, 2, 3, 2.0), (2, 3, 4, 2.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert nearest_neighbours(build_index(vectors), vectors).collect() == []


def test_finds_neighbours_for_less_common_vector_dimensions(spark):
    vectors = make_vectors_df(
        spark, enumerate([[1.0], [2.0], [4.0], [1.0, 1.0], [4.0, 5.0]])
    )
    actual = nearest_neighbours(build_index(vectors), vectors, k=1)
    assert_same_rows(
        actual.collect(),
        [
            (0, 1, 1, 1.0),
            (1, 1, 0, 1.0),
            (2, 1, 1, 2.0),
            (3, 1, 4, 5.0),
            (4, 1, 3, 5.0),
        ],
    )


def test_routing_probes_every_cell_with_a_vector_in_range():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 3))
    centres = fit_centres(points, 40, seed=0)
    cell_ids = find_nearest_centres(points, centres)
    distances = np.linalg.norm(points - centres[cell_ids], axis=1)
    cell_radii = np.array([distances[cell_ids == cell].max() for cell in range(40)])
    cells = IvfCells(centres, cell_radii, rng.integers(1, 4, 40), np.eye(3))
    for offset, query in enumerate(rng.normal(size=(100, 3))):
        rounds = [
            cells.route(query, 0.4, ranks, offset)
            for ranks in (range(1), range(1, 16), range(16, 256))
        ]
        probed, in_range = (
            np.concatenate(rounds).tolist(),
            cell_ids[np.linalg.norm(points - query, axis=1) <= 0.4],
        )
        assert {
            cell + 40 * block
            for cell in in_range
            for block in range(cells.blocks[cell])
        } <= set(probed)
        assert len(set(probed)) == len(probed) < cells.blocks.sum() / 2


def test_queries_scan_only_codes_in_their_own_cluster(spark, monkeypatch):
    calls, original_fn = [], neighbours._meet

    def record_call(entries, probes, *args):
        calls.append((entries.columns, probes.count()))
        return original_fn(entries, probes, *args)

    monkeypatch.setattr(neighbours, "_meet", record_call)
    rng = np.random.default_rng(5)
    points = np.repeat(50 * rng.normal(size=(12, 16)), 100, axis=0) + rng.normal(
        size=(1200, 16)
    )
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    actual = nearest_neighbours(
        build_index(vectors, block_components=1600), vectors.filter("vec_id % 10 = 0")
    )
    assert compute_recall(actual.collect(), dict(enumerate(points))) >= 0.98
    (scan_columns, probe_count), (rerank_columns, rerank_count) = calls
    assert (
        "embedding" not in scan_columns
        and "embedding" in rerank_columns
        and probe_count == rerank_count == 120
    )


def test_breaks_ties_by_id_when_duplicates_span_many_blocks(spark, no_broadcast):
    points = np.random.default_rng(6).normal(size=(450, 8))
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    actual = nearest_neighbours(
        build_index(vectors, block_components=400),
        vectors.filter("vec_id % 3 = 0"),
        k=2,
    )
    top_k = {
        query_id: [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2]
        for query_id in range(0, 450, 3)
    }
    expected = [
        (query_id, rank, vec_id, 0.0)
        for query_id, ids in top_k.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert_same_rows(actual.collect(), expected)
