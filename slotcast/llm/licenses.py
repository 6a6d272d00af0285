"""License text detection using k-gram matching and diagonal voting.

Each rolling word k-gram of a document is joined on its hash to its positions in the templates. A
hit votes for a diagonal: its document position minus its template position. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later votes by one, so nearby
diagonals are merged into candidate spans, which are then verified for word order.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from slotcast.llm.batches import sanitize_text
from slotcast.llm.license_templates import TEMPLATES, Template
from slotcast.operators.joins import lookup_join
from slotcast.sources.storage import materialize

_GRAM_WORDS = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Caps the broadcast template index at tens of megabytes, more than enough for all known licenses.
_MAX_TEMPLATE_GRAMS = 500_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the license ``spans`` in its full ``text``.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A span has
    zero-based ``first_word`` and ``last_word`` positions, its ``template`` index and ``label``, and
    a ``score``: the fraction of template words matched in order. The score is 1 for a phrase and at
    least ``min_score`` for a notice, which tolerates up to ``max_drift`` consecutive inserted or
    deleted words. Spans are sorted and may overlap.

    Null text is treated as empty. Each input row produces one output row, even with a null or
    duplicate id. Other columns are ignored, and empty input returns an empty result. Texts are
    never shuffled.
    """
    index, gram_sizes = _template_index(documents.sparkSession, templates)
    grams = _rolling_grams(documents, gram_sizes).join(broadcast(index), "hash", "left")
    hits = materialize(grams.filter("is_first OR entries IS NOT NULL").drop("hash"))
    # Compare the actual words to rule out hash collisions.
    votes = hits.select("*", inline("entries")).filter("gram = slice(words, 1, size)")

    spans = _verified_spans(_merge_diagonals(votes, max_drift), min_score)
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    joined = lookup_join(
        hits.filter("is_first").select("row", "n_words"), spans_by_row, "row"
    )
    return joined.select(
        "row.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return the template k-gram ``entries`` indexed by ``hash``, and the k-gram sizes to scan."""
    rows, sizes = [], {_GRAM_WORDS}
    for template_id, template in enumerate(templates):
        words, anchor = _words(template.text), _words(template.anchor or template.text)
        starts = [
            i
            for i in range(len(words))
            if anchor and words[i:][: len(anchor)] == anchor
        ]
        if not starts:
            raise ValueError(
                f"A template for {template.label} has no words, or lacks its anchor"
            )
        size = min(_GRAM_WORDS, len(words))
        sizes.add(size)
        metadata = (
            template_id,
            template.label,
            len(words),
            starts[0],
            starts[0] + len(anchor),
        )
        positions = range(len(words) - size + 1)
        rows += [(words[i : i + size], i, metadata) for i in positions]
    if len(rows) > _MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"The templates have over {_MAX_TEMPLATE_GRAMS} words; scan for fewer"
        )
    index = spark.createDataFrame(
        rows,
        """gram array<string>, template_place int, template struct<
            number: int, label: string, length: int, anchor_start: int, anchor_end: int>""",
    )
    entries = collect_list(struct("*")).alias("entries")
    return index.groupBy(xxhash64("gram").alias("hash")).agg(entries), sorted(sizes)


def _rolling_grams(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return a k-gram ``hash`` for each word position (``place``) and ``size``.

    Every document, even an empty one, has one row flagged ``is_first``.
    """
    words = regexp_extract_all(
        translate(sanitize_text(), _UPPER, _UPPER.lower()), lit(_WORD), 0
    )
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    tokenized = documents.select(row_key.alias("row"), words.alias("all_words"))

    n_words = F.size("all_words")
    shifted = (F.slice("all_words", start + 1, n_words) for start in range(_GRAM_WORDS))
    exploded = tokenized.select(
        "row",
        n_words.cast("bigint").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("place", "next"),
    )
    gram_words = [col("next")[str(start)] for start in range(_GRAM_WORDS)]
    hashes = (
        struct(lit(size).alias("size"), xxhash64(*gram_words[:size]).alias("hash"))
        for size in sizes
    )
    return exploded.select("*", inline(array(*hashes))).select(
        *("row", "n_words", "place", "size", "hash"),
        array(*gram_words).alias("words"),
        expr(f"coalesce(place, 0) = 0 AND size = {_GRAM_WORDS}").alias("is_first"),
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into runs, with each run's ``votes`` sorted by document position."""
    match_keys = ["row", "template", "size"]
    diagonals = (
        votes.repartition(*match_keys)
        .groupBy(*match_keys, expr("place - template_place").alias("diagonal"))
        .agg(collect_set(struct("place", "template_place")).alias("votes"))
    )
    window = Window.partitionBy(*match_keys).orderBy("diagonal")
    is_exact = expr("template.anchor_end - template.anchor_start = template.length")
    is_new_run = is_exact | (col("diagonal") - lag("diagonal").over(window) > max_drift)
    runs = diagonals.withColumn("is_apart", is_new_run)
    runs = runs.withColumn("run", count_if("is_apart").over(window))
    merged_votes = sort_array(flatten(collect_list("votes")))
    return runs.groupBy(*match_keys, "run").agg(merged_votes.alias("votes"))


def _verified_spans(runs: DataFrame, min_score: float) -> DataFrame:
    """Return spans for runs that contain the template's anchor and score at least ``min_score``."""
    has_anchor = expr(
        """forall(sequence(template.anchor_start, template.anchor_end - 1), word ->
            exists(votes, vote -> word - vote.template_place BETWEEN 0 AND size - 1))"""
    )
    scored = runs.withColumn("score", _count_aligned_words() / col("template.length"))
    span = struct(
        expr("bigint(votes[0].place)").alias("first_word"),
        expr("bigint(element_at(votes, -1).place + size - 1)").alias("last_word"),
        col("template.number").alias("template"),
        "template.label",
        "score",
    )
    verified = scored.filter((col("score") >= min_score) & has_anchor)
    return verified.select("row", span.alias("span"))


def _count_aligned_words() -> Column:
    """Count the words matched by votes whose positions increase in both document and template."""

    def accumulate_vote(acc: Column, vote: Column) -> Column:
        deltas = (vote[field] - acc[field] for field in ("place", "template_place"))
        n_new_words = least("size", *deltas)
        return when(
            n_new_words > 0, vote.withField("n", acc["n"] + n_new_words)
        ).otherwise(acc)

    initial_value = expr(
        "named_struct('place', -size, 'template_place', -size, 'n', 0)"
    )
    return aggregate("votes", initial_value, accumulate_vote)["n"]
