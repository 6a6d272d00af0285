"""Detect benchmark contamination in documents, including paraphrased items.

Document and benchmark passages are projected into a shared latent semantic space. Pairs with high
cosine similarity are candidates, and a candidate is a leak if enough of the item's words appear in
order in the surrounding text. A lower threshold applies if the item's answer also appears there.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import from_bytes, map_texts, split_words, sanitize_text
from slotcast.llm.latent_space import (
    PASSAGE_WORDS,
    TERM_TYPE,
    Corpus,
    Passages,
    Slice,
    fit_projection,
)
from slotcast.shipping import ship_package
from slotcast.sources.storage import materialize, materialize_result
from slotcast.sources.tables import empty_table

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "share": pa.float64(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)
_CLOSING_WORDS = 4


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. A share is the fraction of an item's words matched in order.

    Items shorter than ``min_words`` are skipped because they could match by chance. The benchmark
    is searched in blocks of ``block_words``, each with its own latent space. This bounds the
    broadcast size and keeps ``rank`` dimensions sufficient to distinguish a block's passages. Up to
    ``blocks_per_read`` blocks share one scan of the documents, which does not affect the results.
    """

    rank: int = 256
    min_cosine: float = 0.5
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    min_words: int = 8
    block_words: int = 12_000
    blocks_per_read: int = 64


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document row and benchmark item found anywhere in its ``text``.

    The columns are ``doc_id``, ``item_id``, the ``share`` of the item matched, the ``cosine`` and
    starting word offset ``near_word`` of the candidate passage, and ``kind``: ``copy`` if the share
    reaches ``copy_share``, ``paraphrase`` if it reaches ``paraphrase_share`` and the answer is
    present, and ``excerpt`` if only one full passage of a longer item reaches ``copy_share``. The
    answer comes from the optional ``answer`` column and defaults to the item's last few words.
    Case and punctuation are ignored.

    Null and empty texts match nothing, ids may be null or duplicated, other columns are ignored,
    and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    leak_dfs = (
        materialize_result(partial(_search_blocks, documents, blocks, settings))
        for blocks in _group_blocks(
            _blocks(benchmark, settings), settings.blocks_per_read
        )
    )
    return reduce(
        DataFrame.union, leak_dfs, empty_table(spark, from_arrow_schema(_LEAKS_SCHEMA))
    )


def remove_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, including all rows that share their id."""
    leaks = find_leaks(documents, benchmark, settings)
    leaked_ids = materialize(leaks.select("doc_id").distinct())
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "anti"
    )


class WordPattern:
    """A word sequence stored as one position bitmask per word, for bit-parallel matching."""

    def __init__(self, words: Sequence[int]) -> None:
        self._length = len(words)
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def common_subsequence(self, text: Sequence[int]) -> int:
        """Return the length of the longest common subsequence of the pattern and ``text``."""
        unmatched = full_mask = (1 << self._length) - 1
        for word_mask in filter(None, map(self._places.get, text)):
            matches = unmatched & word_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self._length - unmatched.bit_count()


@dataclass(frozen=True)
class _Item:
    item_id: int | None
    words: list[str]
    answer: list[str]


def _blocks(benchmark: DataFrame, settings: LeakSettings) -> Iterator[list[_Item]]:
    """Yield blocks of items small enough for 16-bit term ids, fetching one partition at a time."""
    if not settings.min_words <= settings.block_words <= np.iinfo(TERM_TYPE).max // 2:
        raise ValueError("block_words must be from min_words to 32767")
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )
    block, n_words = [], 0
    for row in items_df.distinct().orderBy(*items_df.columns).toLocalIterator():
        for item in _items(row, settings):
            if block and n_words + len(item.words + item.answer) > settings.block_words:
                yield block
                block, n_words = [], 0
            block.append(item)
            n_words += len(item.words + item.answer)
    if block:
        yield block


def _items(row: Row, settings: LeakSettings) -> Iterator[_Item]:
    """Yield the item for a row, split into even chunks if it is longer than a block."""
    words, (_, n_words, _) = split_words(pa.array([row["text"], row["answer"]]))
    words, answer = words[:n_words].to_pylist(), words[n_words:].to_pylist()
    if n_words < settings.min_words:
        return
    if not 0 < len(answer) <= settings.block_words:
        answer = words[-_CLOSING_WORDS:]
    n_chunks = -(-n_words // settings.block_words)
    for start, end in pairwise(n_words * i // n_chunks for i in range(n_chunks + 1)):
        yield _Item(row["item_id"], words[start:end], answer)


def _vocabulary(items: Iterable[_Item]) -> list[str]:
    """Return the items' words indexed by term id. Id 0 is reserved for out-of-vocabulary words."""
    return ["", *sorted({word for item in items for word in item.words + item.answer})]


def _group_blocks(
    blocks: Iterator[list[_Item]], max_blocks: int
) -> Iterator[list[list[_Item]]]:
    """Group up to ``max_blocks`` consecutive blocks whose combined vocabulary fits 16-bit ids."""
    group, group_vocab = [], set()
    for block in blocks:
        block_vocab = set(_vocabulary(block))
        if group and (
            len(group) >= max_blocks
            or len(group_vocab | block_vocab) > np.iinfo(TERM_TYPE).max
        ):
            yield group
            group, group_vocab = [], set()
        group.append(block)
        group_vocab |= block_vocab
    if group:
        yield group


class _Benchmark:
    """A block of items encoded as term ids. Out-of-vocabulary words never count towards a match."""

    def __init__(self, items: list[_Item], settings: LeakSettings) -> None:
        self.settings = settings
        self.vocabulary = _vocabulary(items)
        word_to_id = {word: term_id for term_id, word in enumerate(self.vocabulary)}
        self._ids = [item.item_id for item in items]
        self._terms = [[word_to_id[word] for word in item.words] for item in items]
        self._answers = [[word_to_id[word] for word in item.answer] for item in items]
        self._patterns = list(map(WordPattern, self._terms))
        term_lists = pa.array(self._terms)
        self.passages = Passages.of(
            term_lists.values.to_numpy(), term_lists.offsets.to_numpy()
        )

    def check(self, query: int, text: np.ndarray, near_word: int) -> dict | None:
        """Return a leak if the item containing passage ``query`` matches around ``near_word``."""
        item = self.passages.text[query]
        start = int(self.passages.first_word[query])
        terms = self._terms[item]
        answer = self._answers[item]
        settings = self.settings
        # The two passages may barely overlap, and paraphrasing may lengthen an item by 50%.
        n_before = (start + PASSAGE_WORDS // 2) * 3 // 2
        n_after = PASSAGE_WORDS + (len(terms) - start + len(answer)) * 3 // 2
        context = text[max(0, near_word - n_before) : near_word + n_after].tolist()

        n_matched = self._patterns[item].common_subsequence(context)
        share = n_matched / len(terms)
        excerpt_threshold = settings.copy_share * PASSAGE_WORDS
        if n_matched < settings.min_words:
            return None
        if share >= settings.copy_share:
            kind = "copy"
        elif share >= settings.paraphrase_share and _contains(context, answer):
            kind = "paraphrase"
        elif (
            n_matched >= excerpt_threshold
            and _passage_lcs_length(terms, start, text, near_word) >= excerpt_threshold
        ):
            kind = "excerpt"
        else:
            return None
        return {
            "item_id": self._ids[item],
            "kind": kind,
            "share": share,
            "near_word": near_word,
        }


def _passage_lcs_length(
    terms: list[int], start: int, text: np.ndarray, near_word: int
) -> int:
    context = text[max(0, near_word - PASSAGE_WORDS) : near_word + 2 * PASSAGE_WORDS]
    return WordPattern(terms[start : start + PASSAGE_WORDS]).common_subsequence(
        context.tolist()
    )


def _contains(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _search_blocks(
    documents: DataFrame, blocks: list[list[_Item]], settings: LeakSettings
) -> DataFrame:
    """Find leaks for a group of blocks. Texts are read once; later scans reuse their term ids."""
    vocabulary = pa.array(_vocabulary(chain.from_iterable(blocks)))

    def encode_terms(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        terms = pc.index_in(words, vocabulary).fill_null(0).to_numpy()
        return from_bytes(
            terms.astype(TERM_TYPE), offsets * TERM_TYPE.itemsize, pa.binary()
        )

    terms = map_texts(encode_terms, "binary").alias("terms")
    terms_df = materialize(documents.select(col("doc_id").cast("bigint"), terms))
    corpus = Corpus.of(terms_df, len(vocabulary))
    leak_dfs = []
    for block in (_Benchmark(items, settings) for items in blocks):
        block_terms = pc.index_in(pa.array(block.vocabulary), vocabulary).to_numpy()
        leak_dfs.append(materialize(_search(corpus.restricted_to(block_terms), block)))
    return reduce(DataFrame.union, leak_dfs)


def _search(corpus: Corpus, benchmark: _Benchmark) -> DataFrame:
    """Find leaks for one block. The corpus must use the block's term ids."""
    settings = benchmark.settings
    projection = fit_projection(corpus, benchmark.passages, settings.rank)
    queries = np.vstack(
        [vectors for _, vectors in benchmark.passages.embed(projection)]
    )

    def search_slices(slices: Iterator[Slice]) -> Iterator[pa.RecordBatch]:
        for rows, terms, offsets in slices:
            passages = Passages.of(terms, offsets)
            doc_ids = rows["doc_id"].to_pylist()
            best_leaks = {}
            vectors = passages.embed(projection)
            for passage, query, cosine in _similar_pairs(
                vectors, queries, settings.min_cosine
            ):
                row = passages.text[passage]
                near_word = int(passages.first_word[passage])
                leak = benchmark.check(
                    query, terms[offsets[row] : offsets[row + 1]], near_word
                )
                if (
                    leak
                    and leak["share"]
                    > best_leaks.get((row, leak["item_id"]), {"share": 0})["share"]
                ):
                    best_leaks[row, leak["item_id"]] = leak | {
                        "doc_id": doc_ids[row],
                        "cosine": cosine,
                    }
            yield pa.RecordBatch.from_pylist(list(best_leaks.values()), _LEAKS_SCHEMA)

    return corpus.map_slices(search_slices, from_arrow_schema(_LEAKS_SCHEMA))


def _similar_pairs(
    batches: Iterator[tuple[int, np.ndarray]], queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    queries_transposed = np.ascontiguousarray(queries.T)
    for offset, vectors in batches:
        cosines = (vectors @ queries_transposed).ravel()
        matches = np.flatnonzero(cosines >= min_cosine)
        rows, query_indices = np.divmod(matches, len(queries))
        scores = np.minimum(cosines[matches], 1).tolist()
        yield from zip(
            (offset + rows).tolist(), query_indices.tolist(), scores, strict=True
        )
