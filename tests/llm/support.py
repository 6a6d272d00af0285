"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_WORDS = ["".join(parts) for n in (1, 2) for parts in product(_SYLLABLES, repeat=n)]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    node group tile component fingerprint size shard slot row words hash place terms part start
    score features probability toxic so_far rank vector copies message room digest _tile _key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "Ünïcödé İstanbul ẞ Ⱟ ǅ 漢字かな 😀😀 é",
    "no break   em　 wide\u0085 next line \x1c\x1f",
    "nul\x00byte \x7f﻿�",
    "it's they'll 'S we've ''re 3.14, 1,000; a.b:c!d?e",
    "a  b   c\n\n d \n e\t\tf  ",
    "<|endoftext|>",
    "end \n\n <|endoftext|>  start<|endoftext|><|endoftext|>'s <|endoftext",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    return " ".join(rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names. Operators must not read or fail on them."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the conflicting columns."""
    return add_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.support.collect_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            min_label, max_label = sorted((labels[src], labels[dst]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
