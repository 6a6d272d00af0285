"""Tiled all-pairs comparison within groups of arbitrary size.

Each group is split into tiles of bounded size. Each tile is serialized into one row, which is
replicated to every tile in its group. A task holds at most two tiles at a time, and member pairs
are never materialized as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, explode, expr, pmod, xxhash64

from slotcast.operators.joins import lookup_join
from slotcast.shipping import ship_package
from slotcast.sources.storage import materialize

Tile = dict[str, bytes]


def compare_tiles(
    members: DataFrame,
    tile_rows: int | Column,
    pack: Callable[[pa.Table], Tile],
    compare: Callable[[list[Tile]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on each individual tile and each pair of tiles in the same ``group``.

    ``members`` is hash-partitioned by ``node`` into tiles of about ``tile_rows`` rows, and is read
    twice. ``tile_rows`` may be an aggregate expression over the group.
    """
    spark = members.sparkSession
    ship_package(spark)

    def pack_tile(key: tuple, rows: pa.Table) -> pa.Table:
        packed = pa.array([list(pack(rows).items())], pa.map_(pa.string(), pa.binary()))
        return (
            rows.select(["group", "tile", "n_tiles"])
            .slice(0, 1)
            .append_column("packed", packed)
        )

    def compare_pair(key: tuple, tiles: pa.Table) -> pa.Table:
        return compare(
            [dict(packed) for packed in tiles.sort_by("tile")["packed"].to_pylist()]
        )

    counts = members.groupBy("group").agg(ceil(count("*") / tile_rows).alias("n_tiles"))
    tiled = lookup_join(
        members, materialize(counts.filter("n_tiles > 1")), "group"
    ).fillna({"n_tiles": 1})
    tiled = tiled.withColumn("tile", pmod(xxhash64("node"), "n_tiles"))
    tiles = tiled.groupBy("group", "tile").applyInArrow(
        pack_tile,
        "group bigint, tile bigint, n_tiles bigint, packed map<string, binary>",
    )
    pairs = tiles.withColumn("partner", explode(expr("sequence(0, n_tiles - 1)")))
    pairs = pairs.selectExpr(
        "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
    )
    pair_key = ["group", "low", "high"]
    return (
        repartition_fixed(pairs, pair_key)
        .groupBy(*pair_key)
        .applyInArrow(compare_pair, schema)
    )


def repartition_fixed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but expensive groups."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets joined by each edge, in place. ``roots`` maps nodes to their set's minimum."""
    while (unmerged := np.flatnonzero(roots[src] != roots[dst])).size:
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
