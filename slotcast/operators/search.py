"""Batch text search implemented with equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    collect_set,
    contains,
    explode,
    least,
    levenshtein,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from slotcast.operators.joins import (
    many_to_many_join,
    lookup_join,
    repartition_if_small,
)
from slotcast.operators.ordering import first_per_group
from slotcast.sources.storage import materialize

# Long enough for an n-gram of a login or course code to stay selective among any number of names.
_NGRAM_LENGTH = 8


def substring_join(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every pair of a non-empty ``term`` and a ``text`` that contains it literally.

    Both inputs must hold distinct values and are read more than once. A text that contains a term
    contains all of its n-grams, so each term is only compared with the texts that share its
    rarest n-gram. A short term is treated as a single n-gram.
    """
    ngram_length = least(F.length("term"), lit(_NGRAM_LENGTH))
    ngram_lengths = terms.agg(collect_set(ngram_length)).first()[0]
    term_ngrams = terms.select("term", _explode_ngram_hashes("term", ngram_length))
    ngram_index = (
        repartition_if_small(texts)
        .withColumn("width", explode(lit(ngram_lengths).cast("array<int>")))
        .filter("length(text) >= width")
        .select(
            xxhash64("text").alias("text_hash"),
            _explode_ngram_hashes("text", col("width")),
        )
    )
    frequencies = lookup_join(
        term_ngrams, ngram_index.groupBy("fragment").count(), "fragment"
    )
    rarest_ngrams = first_per_group(
        frequencies, ["term"], [asc_nulls_first("count"), "fragment"]
    )
    blocking_keys = materialize(
        rarest_ngrams.filter("count IS NOT NULL").select("term", "fragment")
    )
    candidates = many_to_many_join(ngram_index, blocking_keys, "fragment").select(
        "term", "text_hash"
    )
    hashed_texts = texts.select(xxhash64("text").alias("text_hash"), "text")
    pairs = lookup_join(candidates, hashed_texts, "text_hash", "inner")
    return pairs.filter(contains("text", "term")).select("term", "text").distinct()


def _explode_ngram_hashes(column: str, ngram_length: Column) -> Column:
    """Explode a string column into one row per distinct n-gram hash."""
    starts = sequence(lit(1), F.length(column) - ngram_length + 1)
    hashes = transform(
        starts, lambda start: xxhash64(substring(column, start, ngram_length))
    )
    return explode(array_distinct(hashes)).alias("fragment")


def one_edit_join(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every pair of a ``term`` and a ``text`` with a Levenshtein distance of exactly 1.

    Each string is expanded into patterns with one wildcard, substituted or inserted at each
    position. Two different strings are one edit apart if and only if they share a pattern.
    """
    candidates = many_to_many_join(
        _explode_wildcard_patterns(terms, "term"),
        _explode_wildcard_patterns(texts, "text"),
        "pattern",
    )
    return (
        candidates.filter(levenshtein("term", "text", 1) == 1)
        .select("term", "text")
        .distinct()
    )


def _explode_wildcard_patterns(df: DataFrame, column: str) -> DataFrame:
    length = F.length(column)
    wildcard_positions = df.withColumn(
        "kept", explode(sequence(lit(0), length))
    ).withColumn("skipped", explode(lit([0, 1])))
    prefix = substring(column, 1, col("kept"))
    suffix = substring(column, col("kept") + col("skipped") + 1, length)
    pattern = xxhash64("kept", prefix, suffix).alias("pattern")
    return wildcard_positions.filter(col("kept") + col("skipped") <= length).select(
        column, pattern
    )
