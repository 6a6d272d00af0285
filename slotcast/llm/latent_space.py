"""Latent semantic analysis: a distributed randomized SVD of the TF-IDF matrix of text passages.

A passage is a sliding window of two adjacent word blocks, so passages overlap by half and any
block-length word sequence is fully contained in one. The matrix A has one row per passage and one
column per term. It is never materialized: each task multiplies its own rows, and only per-term
partial sums are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slotcast.llm.batches import (
    as_bytes,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)

# Texts are encoded as term ids of this dtype. Term 0 represents all out-of-vocabulary words.
TERM_TYPE = np.dtype("<u2")
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_SLICE_WORDS = 400_000
_OVERSAMPLING = 8
_INITIAL_POWER_ITERATIONS = 3
_CACHED_ROWS = 512
_VALUES_PER_SUM = 2048

# A batch of corpus rows, their concatenated term ids, and each row's offset into those ids.
Slice = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Passages:
    """Texts split into fixed-size ``blocks``, with an empty padding block after each text.

    Passage ``p`` starts at block ``first_block[p]``, which is word ``first_word[p]`` of text
    ``text[p]``.
    """

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> Self:
        """Build passages covering every word of the concatenated texts."""
        n_words = np.diff(offsets)
        n_blocks = -(-n_words // BLOCK_WORDS)
        starts = lengths_to_offsets(n_blocks + 1)
        blocks = np.zeros((starts[-1], BLOCK_WORDS), TERM_TYPE)
        blocks.reshape(-1)[concat_ranges(starts[:-1] * BLOCK_WORDS, n_words)] = terms

        n_passages = n_blocks - (n_blocks > 1)
        first_block = concat_ranges(starts[:-1], n_passages)
        text_ids = np.repeat(np.arange(len(n_words)), n_passages)
        return cls(
            blocks,
            first_block,
            text_ids,
            (first_block - starts[text_ids]) * BLOCK_WORDS,
        )

    def count_terms(self, n_terms: int) -> np.ndarray:
        """Return per-term passage and occurrence counts. Term 0 counts as in every passage."""
        words = np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )
        words = np.sort(words.astype(np.int32), axis=1)
        is_new = np.diff(words, axis=1, prepend=0) > 0
        counts = [
            np.bincount(terms, minlength=n_terms)
            for terms in (words[is_new], words.ravel())
        ]
        counts[0][0] = len(words)
        return np.column_stack(counts).astype(np.float64)

    def embed(self, projection: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first passage index, L2-normalized embeddings) batches. Zero vectors stay zero."""
        for offset, vectors in self._times(projection):
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            vectors *= 1 / np.maximum(norms, 1e-12)[:, None]
            yield offset, vectors

    def gram_times(self, idf: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute A'A @ ``vectors`` for these rows of A, each normalized by its IDF weights."""
        block_sums = (idf[:, 0] ** 2).take(self.blocks).sum(axis=1)
        weights = np.maximum(
            block_sums[self.first_block] + block_sums[self.first_block + 1], 1
        )
        by_block = np.zeros((len(self.blocks), vectors.shape[1]), np.float32)
        for offset, product in self._times(idf * vectors):
            batch = slice(offset, offset + len(product))
            product *= 1 / weights[batch, None]
            by_block[self.first_block[batch] + 1] = product
            by_block[self.first_block[batch]] += product

        terms = self.blocks.ravel()
        blocks_by_term = np.argsort(terms, kind="stable") // BLOCK_WORDS
        bounds = lengths_to_offsets(np.bincount(terms)).tolist()
        by_term = np.zeros_like(vectors)
        ones = np.ones(_CACHED_ROWS, np.float32)
        for total, (start, end) in zip(by_term[1:], pairwise(bounds[1:]), strict=False):
            for offset in range(start, end, _CACHED_ROWS):
                block_ids = blocks_by_term[offset : min(offset + _CACHED_ROWS, end)]
                total += ones[: len(block_ids)].dot(by_block.take(block_ids, axis=0))
        return idf * by_term

    def _times(self, term_matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Multiply term counts by a matrix with one row per term, in CPU-cache-sized batches.

        Blocks are sorted by descending number of in-vocabulary terms, with those terms first in
        each block, so that term 0 can be skipped.
        """
        sorted_terms = -np.sort(-self.blocks.astype(np.int32), axis=1)
        n_known = np.count_nonzero(sorted_terms, axis=1)
        for offset in range(0, len(self.first_block), _CACHED_ROWS):
            starts = self.first_block[offset : offset + _CACHED_ROWS]
            block_order = starts[0] + np.argsort(-n_known[starts[0] : starts[-1] + 2])
            columns = sorted_terms[block_order].T
            sums = term_matrix.take(columns[0], axis=0)
            for terms, n in zip(
                columns[1:], np.count_nonzero(columns[1:], axis=1), strict=True
            ):
                sums[:n] += term_matrix.take(terms[:n], axis=0)
            block_to_row = np.argsort(block_order)
            product = sums.take(block_to_row[starts - starts[0]], axis=0)
            product += sums.take(block_to_row[starts - starts[0] + 1], axis=0)
            yield offset, product


@dataclass(frozen=True)
class Corpus:
    """Stored ``rows``, a term id mapping (``numbers``) applied on read, and per-term ``counts``.

    Remapping lets any subset of the stored vocabulary reuse the same table and counts.
    """

    rows: DataFrame
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_terms: int) -> Self:
        """Build a corpus, aggregating :meth:`Passages.count_terms` over all passages."""
        corpus = cls(df, np.arange(n_terms).astype(TERM_TYPE), np.zeros((n_terms, 2)))
        count_terms = partial(Passages.count_terms, n_terms=n_terms)
        return replace(
            corpus, counts=_sum_over_passages(corpus, count_terms, corpus.counts)
        )

    def restricted_to(self, terms: np.ndarray) -> Self:
        """Return the corpus restricted to ``terms``, reindexed in order. Term 0 must come first."""
        term_id_map = np.zeros(len(self.counts), TERM_TYPE)
        term_id_map[terms] = np.arange(len(terms))
        return replace(
            self, numbers=term_id_map[self.numbers], counts=self.counts[terms]
        )

    def map_slices(
        self,
        func: Callable[[Iterator[Slice]], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each partition, passing its rows as slices of bounded size."""
        term_id_map = self.numbers

        def iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
            for batch in batches:
                for row_slice in bounded_slices(
                    batch["terms"], _SLICE_WORDS * TERM_TYPE.itemsize
                ):
                    data, offsets = as_bytes(batch["terms"][row_slice])
                    terms = term_id_map.take(data.view(TERM_TYPE))
                    yield batch[row_slice], terms, offsets // TERM_TYPE.itemsize

        return self.rows.mapInArrow(lambda batches: func(iter_slices(batches)), schema)


def fit_projection(corpus: Corpus, queries: Passages, rank: int) -> np.ndarray:
    """Fit the projection from term counts to the latent space: IDF times right singular vectors.

    A holds all passages of ``corpus`` and ``queries``, each normalized by its IDF weights. The
    queries get the same total weight as the corpus; otherwise their rare words would be projected
    away. A random basis is refined by power iteration. The first iterations approximate the corpus
    from its term counts; after this warm start, one scan converges further than two from a cold
    start.
    """
    n_terms = len(corpus.counts)
    corpus_counts = corpus.counts
    query_counts = queries.count_terms(n_terms)
    n_passages = max(1, corpus_counts[0, 0])
    passage_freq = corpus_counts[:, :1] + query_counts[:, :1]
    idf = (1 + np.log((1 + passage_freq[0]) / (1 + passage_freq))).astype(np.float32)
    idf[0] = 0

    def estimate_gram_product(vectors: np.ndarray) -> np.ndarray:
        """Approximate A'A @ ``vectors`` for the corpus, assuming independent terms."""
        tf_idf = corpus_counts[:, 1:] * idf
        product = tf_idf * idf * vectors + tf_idf @ (tf_idf.T @ vectors) / n_passages
        return product / max(1, np.sum(tf_idf * idf))

    def compute_gram_product(vectors: np.ndarray) -> np.ndarray:
        gram_times = partial(Passages.gram_times, idf=idf, vectors=vectors)
        return _sum_over_passages(corpus, gram_times, vectors) / n_passages

    basis = np.random.default_rng(0).standard_normal(
        (n_terms, rank + _OVERSAMPLING), np.float32
    )
    for gram_fn in (
        *[estimate_gram_product] * _INITIAL_POWER_ITERATIONS,
        compute_gram_product,
    ):
        product = gram_fn(basis) + queries.gram_times(idf, basis) / query_counts[0, 0]
        basis = np.linalg.svd(product, full_matrices=False).U.astype(np.float32)
    return idf * basis[:, :rank]


def _sum_over_passages(
    corpus: Corpus, matrix_fn: Callable[[Passages], np.ndarray], prototype: np.ndarray
) -> np.ndarray:
    """Sum ``matrix_fn`` over the corpus, first per partition and then per chunk of matrix rows."""
    shape, dtype = prototype.shape, prototype.dtype
    chunk_rows = -(-_VALUES_PER_SUM // shape[1])

    def sum_partition(slices: Iterator[Slice]) -> Iterator[pa.RecordBatch]:
        total = sum(
            matrix_fn(Passages.of(terms, offsets)) for _, terms, offsets in slices
        )
        if np.ndim(total):
            starts = np.arange(0, shape[0], chunk_rows)
            chunks = [
                chunk.tobytes() for chunk in np.split(total.astype(dtype), starts[1:])
            ]
            yield pa.record_batch({"first": starts, "values": chunks})

    def sum_chunks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk.as_py() for batch in batches for chunk in batch["values"])
        total = sum(np.frombuffer(chunk, dtype) for chunk in chunks)
        yield pa.record_batch({"first": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "first bigint, values binary"
    partial_sums = corpus.map_slices(sum_partition, schema)
    total = np.zeros(shape)
    for start, values in (
        partial_sums.groupBy("first").applyInArrow(sum_chunks, schema).collect()
    ):
        total[start : start + chunk_rows] = np.frombuffer(values, dtype).reshape(
            -1, shape[1]
        )
    return total
