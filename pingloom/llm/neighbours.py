"""Approximate nearest neighbour search by Euclidean distance, using an IVF index with one-bit quantisation.

Implements Gao and Long, "RaBitQ" (2024). Each vector's residual from its cell centroid is randomly rotated and
stored as one sign bit per dimension, plus two scalars: its norm and its alignment with the quantised vector.
Popcounts against a query quantised to four bits give an unbiased inner product estimate with a known error bound.

Cells are split into blocks of bounded size. Each query probes them in rounds, nearest first: the first one, then up
to the 16th, then up to the 256th, and so on until all are covered. Each round has three steps:

1. Prune cells that cannot contain a vector closer than the query's current k-th neighbour.
2. Scan the codes and scalars of the remaining blocks, using the error bounds to select candidates for reranking.
3. Rerank against the original vectors, only in blocks with candidates. The distances tighten the next round's bounds.

Vectors that are null, empty or zero, contain a null or non-finite component, or have a null id are filtered out.
Vectors of different dimensions are not comparable, so each dimension is indexed and searched separately. Rows are
deduplicated by id, keeping the minimum vector. Ties are broken by the smaller id. Empty input returns no rows. Other
columns are dropped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from math import ceil, inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    row_number,
    sequence,
)

from pingloom.llm.frames import (
    skew_join_groups,
    deterministic_uniform,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.vector_codes import (
    IvfCells,
    Quantiser,
    estimate_cosines,
    fit_centres,
    select_knn_candidates,
    find_nearest_centres,
)
from pingloom.llm.words import concat_ranges
from pingloom.llm.workers import distribute_package
from pingloom.operators.joins import salt
from pingloom.scratch import release
from pingloom.session import create_empty_df

# Target number of vector components per block. A task screens one block for as many queries as it has vectors.
BLOCK_COMPONENTS = 2_000_000
# Reranking is much cheaper per query, so each replica of a block's vectors serves this many queries.
RERANKS_PER_TASK = 2_000_000
# Approximate number of components sampled to fit the centroids. All vectors are still indexed.
SAMPLE_COMPONENTS = 2_000_000
MAX_CELLS = 1024
MAX_DIMENSIONS = 4096
ROUND_GROWTH_FACTOR = 16

_SAMPLES_PER_CELL = 8
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, distance double"


@dataclass(frozen=True)
class VectorSpace:
    """Index over vectors of the same dimension.

    ``entries`` is a checkpoint of ``block``, ``vec_id``, ``embedding``, ``code``, ``radius`` and ``alignment``.
    """

    cells: Broadcast[IvfCells]
    entries: DataFrame
    dimensions: int
    block_rows: int


VectorIndex = list[VectorSpace]


def build_index(
    vectors_df: DataFrame, seed: int = 0, block_components: int = BLOCK_COMPONENTS
) -> VectorIndex:
    """Build an index over every valid ``embedding``."""
    distribute_package(vectors_df.sparkSession)
    valid_df = checkpoint_to_storage(_clean_vectors(vectors_df))
    dim_counts_df = valid_df.groupBy(
        least(F.size("embedding"), lit(MAX_DIMENSIONS + 1))
    ).count()
    dim_counts = dict(dim_counts_df.collect()) or {1: 0}
    if max(dim_counts) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} dimensions at most")
    index = [
        _encode_space(valid_df, dim, size, seed, block_components)
        for dim, size in sorted(dim_counts.items())
    ]
    release(valid_df)
    return index


def nearest_neighbours(
    index: VectorIndex, queries_df: DataFrame, k: int = 10, deviations: float = 2.5
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and exact ``distance`` of each query's k nearest neighbours.

    The query's own ``vec_id`` is returned as ``query_id``, and self-matches are excluded. ``deviations`` sets the
    width of the error bound: larger values rerank more candidates and improve recall.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    valid_df = checkpoint_to_storage(
        _clean_vectors(queries_df).toDF("query_id", "target")
    )
    neighbours_df = reduce(
        DataFrame.union,
        [_search_space(space, valid_df, k, deviations) for space in index],
    )
    release(valid_df)
    return _top_k(neighbours_df, k)


def _encode_space(
    vectors_df: DataFrame, dimensions: int, size: int, seed: int, block_components: int
) -> VectorSpace:
    space_df = vectors_df.filter(F.size("embedding") == dimensions)
    block_rows = ceil(block_components / dimensions)
    sample_table = (
        space_df.filter(
            deterministic_uniform("vec_id") * (size * dimensions) < SAMPLE_COMPONENTS
        )
        .toArrow()
        .sort_by("vec_id")
    )
    sample = (
        _to_matrix(sample_table["embedding"].combine_chunks())
        if len(sample_table)
        else np.zeros((1, dimensions))
    )
    centres = fit_centres(
        sample,
        min(ceil(size / block_rows), len(sample) // _SAMPLES_PER_CELL, MAX_CELLS),
        seed,
    )
    rotation = Quantiser.around(centres[0], seed).rotation
    broadcast = vectors_df.sparkSession.sparkContext.broadcast
    encoded_df = checkpoint_to_storage(
        space_df.withColumn(
            "entry", _encode_embedding(broadcast((centres, rotation)))
        ).select(*space_df.columns, "entry.*")
    )

    max_radii = np.zeros(len(centres))
    block_counts = np.zeros(len(centres), np.int64)
    for cell, max_radius, row_count in (
        encoded_df.groupBy("cell").agg(F.max("radius"), count("*")).collect()
    ):
        max_radii[cell], block_counts[cell] = max_radius, ceil(row_count / block_rows)
    block_id = salt("vec_id", lit(block_counts)[col("cell")]).cast("bigint") * len(
        centres
    ) + col("cell")
    cells = broadcast(IvfCells(centres, max_radii, block_counts, rotation))
    return VectorSpace(
        cells,
        encoded_df.withColumn("block", block_id).drop("cell"),
        dimensions,
        block_rows,
    )


def _encode_embedding(model: Broadcast) -> Column:
    """Encode ``embedding`` as its cell, code, radius and alignment, using the broadcast centroids and rotation."""

    @arrow_udf("struct<cell: int, code: binary, radius: double, alignment: double>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centres, rotation = model.value
        for vectors in map(_to_matrix, batches):
            cells = find_nearest_centres(vectors, centres)
            codes, radii, alignments = Quantiser(centres[cells], rotation).encode(
                vectors
            )
            columns = [
                cells.astype(np.int32),
                [code.tobytes() for code in codes],
                radii,
                alignments,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["cell", "code", "radius", "alignment"]
            )

    return encode("embedding")


def _search_space(
    space: VectorSpace, queries_df: DataFrame, k: int, deviations: float
) -> DataFrame:
    """Find and checkpoint the k nearest neighbours of each query whose dimension matches the space."""
    cells = space.cells
    space_queries_df = queries_df.filter(F.size("target") == space.dimensions)
    codes_df = space.entries.drop("embedding")
    vectors_df = space.entries.drop("code", "alignment")
    request_schema = f"block bigint, query_id bigint, target {space_queries_df.schema['target'].dataType.simpleString()}"
    request_schema += ", to_beat double, runs array<int>"

    def select_candidates(
        entries: pa.RecordBatch, visits: pa.RecordBatch
    ) -> pa.RecordBatch:
        return _screen_block(cells.value, entries, visits, k, deviations)

    top_k_df = create_empty_df(
        queries_df.sparkSession,
        "query_id bigint, rank int, vec_id bigint, distance double",
    )
    probe_range = range(1)
    while probe_range.start < cells.value.blocks.sum():
        bounds_df = top_k_df.filter(col("rank") == k).select(
            "query_id", col("distance").alias("to_beat")
        )
        bounded_df = space_queries_df.join(bounds_df, "query_id", "left").withColumn(
            "to_beat", coalesce("to_beat", lit(inf))
        )
        routed_df, metrics = checkpoint_with_metrics(
            bounded_df.withColumn("blocks", _route_query(cells, probe_range)),
            visits=F.sum(F.size("blocks")),
        )
        if metrics["visits"]:
            visits_df = routed_df.select(
                explode("blocks").alias("block"), "query_id", "target", "to_beat"
            )
            requests_df = _meet(
                codes_df, visits_df, space.block_rows, select_candidates, request_schema
            )
            reranked_df = _meet(
                vectors_df,
                requests_df,
                RERANKS_PER_TASK,
                partial(_rerank_block, k=k),
                _NEIGHBOUR_SCHEMA,
            )
            top_k_df, previous_df = (
                checkpoint_to_storage(
                    _top_k(reranked_df.unionByName(top_k_df.drop("rank")), k)
                ),
                top_k_df,
            )
            release(requests_df, reranked_df, previous_df)
        release(routed_df)
        probe_range = range(probe_range.stop, probe_range.stop * ROUND_GROWTH_FACTOR)
    return top_k_df


def _route_query(cells: Broadcast[IvfCells], probe_range: range) -> Column:
    """Return the blocks each query probes in this round. Queries start at different blocks within a large cell."""

    @arrow_udf("array<bigint>")
    def route(
        targets: pa.Array, max_distances: pa.Array, offsets: pa.Array
    ) -> pa.Array:
        queries = zip(
            _to_matrix(targets), max_distances.to_pylist(), offsets.to_pylist()
        )
        routes = [
            cells.value.route(target, bound, probe_range, offset)
            for target, bound, offset in queries
        ]
        return pa.array(routes, pa.list_(pa.int64()))

    return route("target", "to_beat", F.hash("query_id"))


def _meet(
    entries: DataFrame,
    visits: DataFrame,
    side_rows: int,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Cogroup index entries and queries by ``block``, apply ``compare``, and checkpoint the result.

    Each block is replicated once per ``side_rows`` queries. Queries are salted across replicas and streamed in batches.
    """
    query_counts_df = checkpoint_to_storage(
        visits.groupBy("block").agg(count("*").alias("members"))
    )
    n_salts = F.ceil(col("members") / side_rows).cast("int")
    entry_columns = entries.columns
    visit_columns = visits.columns

    def add_salt(df: DataFrame, salt_col: Column) -> DataFrame:
        return skew_join_groups(df, query_counts_df, "block").select(
            *df.columns, salt_col.alias("side")
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            chain.from_iterable(map(_split_by_tile, batches)), itemgetter(0)
        ):
            entry_batches = []
            for _, batch in tile:
                if batch["query_id"].null_count:
                    entry_batches.append(batch.select(entry_columns))
                elif entry_batches:
                    yield compare(
                        _sort_by_radius(entry_batches), batch.select(visit_columns)
                    )

    replicated_df = add_salt(entries, explode(sequence(lit(0), n_salts - 1)))
    salted_df = add_salt(visits, salt("query_id", n_salts))
    combined_df = replicated_df.unionByName(
        salted_df, allowMissingColumns=True
    ).repartition("block", "side")
    result_df = checkpoint_to_storage(
        combined_df.sortWithinPartitions("block", "side", "query_id").mapInArrow(
            compare_partition, returns
        )
    )
    release(query_counts_df)
    return result_df


def _split_by_tile(batch: pa.RecordBatch) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split a batch into contiguous slices keyed by ``[block, side]``, each with only entries or only queries."""
    keys = np.column_stack([batch["block"], batch["side"], batch["query_id"].is_null()])
    starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    return (
        (keys[start, :2].tolist(), batch[start:end])
        for start, end in pairwise([*starts, len(batch)])
    )


def _screen_block(
    cells: IvfCells,
    entries: pa.RecordBatch,
    visits: pa.RecordBatch,
    k: int,
    deviations: float,
) -> pa.RecordBatch:
    """Return the queries with rerank candidates in this block, adding the candidates' start/end offsets as ``runs``."""
    ids, radii, alignments = (
        entries[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    codes = np.asfortranarray(
        np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint64).reshape(
            len(ids), -1
        )
    )
    rotated = cells.quantiser_of(visits["block"][0].as_py()).directions(
        _to_matrix(visits["target"])
    )
    queries = zip(visits["query_id"].to_numpy(), visits["to_beat"].to_numpy(), *rotated)
    runs = []
    for query_id, max_distance, direction, radius in queries:
        cosines, errors = estimate_cosines(codes, alignments, direction)
        sq_distances = radii**2 + radius**2 - 2 * radius * radii * cosines
        sq_distances[ids == query_id] = inf
        is_candidate = select_knn_candidates(
            sq_distances, 2 * radius * deviations * radii * errors, k, max_distance
        )
        runs.append(
            np.flatnonzero(np.diff(is_candidate, prepend=False, append=False)).astype(
                np.int32
            )
        )
    return visits.append_column("runs", pa.array(runs, pa.list_(pa.int32()))).filter(
        [len(offsets) > 0 for offsets in runs]
    )


def _rerank_block(
    entries: pa.RecordBatch, requests: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each request's k nearest candidates by exact distance, dropping any farther than ``to_beat``."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"])
    results = []
    queries = zip(
        requests["query_id"].to_numpy(),
        requests["to_beat"].to_numpy(),
        requests["runs"],
    )
    for (query_id, max_distance, runs), target in zip(
        queries, _to_matrix(requests["target"])
    ):
        starts, ends = runs.values.to_numpy().reshape(-1, 2).T
        candidates = concat_ranges(starts, ends - starts)
        distances = np.sqrt(((vectors[candidates] - target) ** 2).sum(axis=1))
        nearest = np.lexsort((ids[candidates], distances))[:k]
        nearest = nearest[distances[nearest] <= max_distance]
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                distances[nearest],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
    )


def _sort_by_radius(entries: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sort a block into the order that ``runs`` indexes: by radius, then id.

    This keeps duplicates and near-duplicates, which the error bounds cannot separate, close together.
    """
    sorted_table = pa.Table.from_batches(entries).sort_by(
        [("radius", "ascending"), ("vec_id", "ascending")]
    )
    return sorted_table.combine_chunks().to_batches()[0]


def _top_k(neighbours_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return neighbours_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_df = vectors_df.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
