"""Near-duplicate document detection using SimHash and BK-trees.

Fingerprints are deduplicated and split into bit blocks. Two within Hamming distance r agree on all
but at most r blocks, so bucketing on every combination of all but r blocks guarantees that they
share a bucket. Each bucket has a BK-tree, and the trees are grouped into shards. An oversized shard
is split into tiles whose trees are exchanged directly between executors.
"""

from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from slotcast.llm.batches import map_texts
from slotcast.llm.bk_forest import BKForest
from slotcast.llm.tiles import Tile, compare_tiles, union_sets
from slotcast.operators.graphs import connected_components
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.shipping import ship_package
from slotcast.sources.storage import materialize

_SEED = 42
_BITS = 64
# Add blocks until uniformly distributed fingerprints give trees of at most this size, or until
# another block would exceed the replication limit.
_TREE_NODES = 256
_MAX_COPIES = 64


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the signed 64-bit SimHash ``fingerprint`` of each full ``text``.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. A text shorter than ``shingle_words`` is a
    single shingle. A text that is null or has no words gets fingerprint zero.
    """
    ship_package(documents.sparkSession)

    def hash_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return documents.select(
        "doc_id", map_texts(hash_batch, "bigint").alias("fingerprint")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. Texts without words are linked like any others.
    Duplicate rows are preserved, null ids are ignored when choosing component ids, other columns
    are ignored, and empty input returns an empty result. ``tile_rows`` bounds the work per task and
    does not affect the result.
    """
    hashed = materialize(fingerprints(documents, shingle_words))
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(spanning_links(nodes, max_distance, tile_rows))

    labeled = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = lookup_join(labeled, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(hashed, lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicates` component, with all columns.

    Ties on id are broken by the text that sorts first. Rows with a null id are dropped.
    """
    canonical = near_duplicates(documents, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    matched = documents.select("doc_id", struct("*").alias("row")).join(
        canonical, "doc_id", "semi"
    )
    return first_per_group(matched, ["doc_id"], ["row.text"]).select("row.*")


def spanning_links(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all fingerprints within ``max_distance``.

    Each task reduces its matches to a spanning forest with at most one edge per fingerprint, so a
    large cluster of near-duplicates adds no more rows to a task's output than it has members.
    """
    n_fingerprints = distinct_fingerprints.count()
    masks = block_masks(n_fingerprints, max_distance)
    # Size shards at half a tile on average, so that only skewed shards need to be split.
    n_shards = 2 * n_fingerprints * len(masks) // tile_rows + 1
    node = col("fingerprint")
    buckets = array(*(xxhash64(lit(mask), node.bitwiseAND(mask)) for mask in masks))
    members = distinct_fingerprints.select(
        node.alias("node"), explode(buckets).alias("bucket")
    )
    members = members.withColumn("group", pmod("bucket", lit(n_shards)))
    search = partial(_search_trees, radius=max_distance)
    return compare_tiles(
        members, tile_rows, _build_trees, search, "one bigint, other bigint"
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` match on at least one."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_blocks = max_distance + 1
    while (
        n_fingerprints > _TREE_NODES * 2 ** (_BITS * (1 - max_distance / n_blocks))
        and comb(n_blocks + 1, max_distance) <= _MAX_COPIES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def _build_trees(members: pa.Table) -> Tile:
    members = members.sort_by("node")
    forest = BKForest.build(members["bucket"].to_numpy(), members["node"].to_numpy())
    return {name: values.tobytes() for name, values in vars(forest).items()}


def _search_trees(tiles: list[Tile], radius: int) -> pa.Table:
    forests = [
        BKForest(**{n: np.frombuffer(v, np.int64) for n, v in t.items()}) for t in tiles
    ]
    probes, trees = forests[0], forests[-1]
    nodes = np.concatenate([forest.fingerprints for forest in forests])
    tree_offset = len(nodes) - len(trees.fingerprints)

    roots = np.arange(len(nodes))
    for probe_indices, match_indices in trees.search(
        probes.buckets, probes.fingerprints, radius
    ):
        union_sets(roots, probe_indices, tree_offset + match_indices)
    is_non_root = nodes != nodes[roots]
    return pa.table({"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]})
