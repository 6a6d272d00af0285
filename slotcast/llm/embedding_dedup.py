"""Find near-duplicate embeddings with an exact cosine similarity join, prefiltered on int8 codes.

A unit vector u is quantised to scale * code with error e = |u - scale * code|. By Cauchy-Schwarz,
the dot product of two quantised vectors differs from the cosine by at most e1 + e2 + e1 * e2. Tiles
of codes are multiplied pairwise to find the candidates that this bound cannot rule out. Only those
vectors are fetched in full, and only their candidate pairs are recomputed in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    size,
    when,
)

from slotcast.llm.tiles import Tile, compare_tiles, repartition_fixed, union_sets
from slotcast.operators.graphs import connected_components
from slotcast.operators.joins import lookup_join
from slotcast.sources.storage import materialize

_MAX_CODE = 127
# Allows for rounding error in the bound itself, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-6
# Sized so that the matrix product of a strip and a panel fits in the CPU cache.
_STRIP_ROWS = 128
_PANEL_ROWS = 4096
_RECOMPUTED_VALUES = 1 << 17
# Two tiles of this many values take about 100 MB in double precision.
_MAX_TILE_VALUES = 6_000_000
_MIN_TILE_ROWS = 2048
_PAIRS_PER_CORE = 3

_IS_COMPARABLE = """
    exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def near_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same dimension are linked if their cosine similarity is at least ``threshold``.
    Each connected component is labelled with its smallest id, and only that vector is marked as
    kept. An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has
    no links. Rows are deduplicated by id, keeping the smallest valid vector; rows with a null id
    and other columns are ignored. Empty input gives an empty result. ``tile_rows`` does not affect
    the results; its default depends on the vector count, the dimension and the cluster's cores.
    """
    min_valid_vector = F.min(when(expr(_IS_COMPARABLE), col("embedding"))).alias(
        "vector"
    )
    vectors = (
        embeddings.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(min_valid_vector)
    )
    # Compare exact duplicates only once. Invalid vectors get a null digest so they never match.
    digest = "IF(vector IS NULL, NULL, struct(xxhash64(vector), xxhash64(1, vector)))"
    vectors = materialize(vectors.withColumn("digest", expr(digest)))
    deduplicated = materialize(
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").cast("bigint").alias("node"), count("*").alias("copies"))
    )

    links = materialize(_find_links(deduplicated.drop("digest"), threshold, tile_rows))
    degrees = links.groupBy("node").agg(F.sum("n_similar").alias("n_similar"))
    components = connected_components(links.selectExpr("node AS one", "root AS other"))
    node_stats = (
        deduplicated.drop("vector")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    return lookup_join(vectors.drop("vector"), node_stats, "digest").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_similar, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Normalised vectors stored as int8 ``codes``, with ``scales`` and quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Normalise and quantise row vectors, which must be finite and non-zero."""
        normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(normalised).max(axis=1) / _MAX_CODE
        codes = np.rint(normalised / scales[:, None]).astype(np.int8)
        return cls(
            codes, scales, np.linalg.norm(normalised - codes * scales[:, None], axis=1)
        )

    def candidates(
        self, other: Self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row pairs whose cosine similarity may reach ``threshold``, in bounded batches.

        In a self-join (``other is self``), each pair of different rows is yielded once.
        """
        for row_start in range(0, len(self.codes), _PANEL_ROWS):
            panel = self._panel(row_start)
            for col_start in range(
                row_start if other is self else 0, len(other.codes), _PANEL_ROWS
            ):
                other_panel = (
                    panel
                    if other is self and col_start == row_start
                    else other._panel(col_start)
                )
                for rows, columns in panel._candidates_by_strip(other_panel, threshold):
                    yield row_start + rows, col_start + columns

    def _panel(self, start: int) -> Self:
        return type(self)(
            *(values[start : start + _PANEL_ROWS] for values in vars(self).values())
        )

    def _candidates_by_strip(
        self, other: Self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # BLAS has no integer matrix multiply, but floats represent these integer sums exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        codes = self.codes.astype(dtype)
        other_codes = other.codes.astype(dtype).T
        other_scales = other.scales.astype(dtype)
        other_error_factors = (1 + other.errors).astype(dtype)
        cutoff = 1 + threshold - _ROUNDING_TOLERANCE
        for start in range(0, len(codes), _STRIP_ROWS):
            strip = slice(start, start + _STRIP_ROWS)
            products = codes[strip] @ other_codes
            products *= other_scales
            if other is self:
                np.fill_diagonal(products[:, strip], 0)
            scales = self.scales[strip].astype(dtype)
            error_factors = (1 + self.errors[strip]).astype(dtype)
            row_bounds = (
                products.max(axis=1) * scales
                + error_factors * other_error_factors.max()
            )
            candidates = np.flatnonzero(row_bounds >= cutoff)
            bounds = (
                products[candidates] * scales[candidates, None]
                + error_factors[candidates, None] * other_error_factors
            )
            rows, columns = np.nonzero(bounds >= cutoff)
            rows = start + candidates[rows]
            pair_filter = rows < columns if other is self else slice(None)
            yield rows[pair_filter], columns[pair_filter]


def choose_tile_rows(n_vectors: Column, n_dims: Column, n_cores: int) -> Column:
    """Return the largest tile size that fits in task memory and gives each core a few tile pairs.

    Each code is sent once per tile, so shuffle volume stays linear in the number of vectors as
    long as the tile size can grow instead of the tile count.
    """
    n_tiles = isqrt(2 * _PAIRS_PER_CORE * n_cores)
    target_rows = greatest(ceil(n_vectors / n_tiles), lit(_MIN_TILE_ROWS))
    return least(target_rows, ceil(_MAX_TILE_VALUES / n_dims))


def _find_links(
    deduplicated: DataFrame, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Return one row per tile pair and linked ``node``, with its ``n_similar`` and ``root``."""

    def link_tile_pair(key: tuple, candidates: pa.Table) -> pa.Table:
        return _link_candidates(candidates, threshold)

    n_cores = deduplicated.sparkSession.sparkContext.defaultParallelism
    candidates = compare_tiles(
        deduplicated.withColumn("group", size("vector").cast("bigint")),
        tile_rows or choose_tile_rows(count("*"), col("group"), n_cores),
        _quantise,
        partial(_find_candidates, threshold=threshold),
        "pair string, side bigint, node bigint",
    )
    with_vectors = repartition_fixed(
        materialize(candidates).join(deduplicated, "node"), ["pair"]
    )
    return with_vectors.groupBy("pair").applyInArrow(
        link_tile_pair, "node bigint, root bigint, n_similar bigint"
    )


def _matrix(members: pa.Table) -> np.ndarray:
    values = members["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(members), -1)
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise(members: pa.Table) -> Tile:
    members = members.sort_by("node")
    arrays = vars(QuantisedVectors.of(_matrix(members))) | {
        "nodes": members["node"].to_numpy()
    }
    return {name: values.tobytes() for name, values in arrays.items()}


def _find_candidates(tiles: list[Tile], threshold: float) -> pa.Table:
    """Return the nodes with a candidate match in one tile or across two, each with its ``side``."""
    nodes = [np.frombuffer(tile["nodes"], np.int64) for tile in tiles]
    sides = []
    for tile, ids in zip(tiles, nodes, strict=True):
        codes = np.frombuffer(tile["codes"], np.int8).reshape(len(ids), -1)
        scales = np.frombuffer(tile["scales"])
        errors = np.frombuffer(tile["errors"])
        sides.append(QuantisedVectors(codes, scales, errors))

    is_candidate = [np.zeros(len(ids), bool) for ids in nodes]
    for rows, columns in sides[0].candidates(sides[-1], threshold):
        is_candidate[0][rows] = is_candidate[-1][columns] = True
    side = np.repeat(np.arange(len(nodes)), list(map(len, nodes)))
    pair_key = pa.repeat(" ".join(sorted(str(ids[0]) for ids in nodes)), len(side))
    node_table = pa.table(
        {"pair": pair_key, "side": side, "node": np.concatenate(nodes)}
    )
    return node_table.filter(np.concatenate(is_candidate))


def _link_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's match count and component root within a single tile pair."""
    candidates = candidates.sort_by([("side", "ascending"), ("node", "ascending")])
    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    vectors = _matrix(candidates)
    n_right = pc.sum(candidates["side"]).as_py()
    right_offset = len(nodes) - n_right if n_right else 0
    sides = [
        QuantisedVectors.of(side)
        for side in np.split(vectors, [right_offset])
        if len(side)
    ]

    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    roots = np.arange(len(nodes))
    n_similar = np.zeros(len(nodes), np.int64)
    for left, columns in sides[0].candidates(sides[-1], threshold):
        right = right_offset + columns
        is_link = (
            _dot_products(vectors, left, right)
            / np.sqrt(sq_norms[left] * sq_norms[right])
            >= threshold
        )
        left, right = left[is_link], right[is_link]
        np.add.at(n_similar, left, copies[right])
        np.add.at(n_similar, right, copies[left])
        union_sets(roots, left, right)
    node_stats = pa.table({"node": nodes, "root": nodes[roots], "n_similar": n_similar})
    return node_stats.filter(n_similar > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = max(1, _RECOMPUTED_VALUES // vectors.shape[1])
    for batch in (slice(i, i + batch_size) for i in range(0, len(left), batch_size)):
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return products
