"""Score toxicity by compression distance: flag windows that a toxic dictionary compresses better.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. Toxic text is mostly
ordinary words, so dictionaries trained on the full text would differ by little more than noise.
Each is therefore trained on its class's discriminative words. Words are hashed to eight bytes
before compression, so a match is always a whole word and short and long words carry equal weight.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, md5, octet_length, xxhash64
from xxhash import xxh64_intdigest

from slotcast.llm.batches import (
    from_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from slotcast.shipping import ship_package
from slotcast.sources.storage import materialize

# Minimum score at which a document is rejected. False negatives cost more than false positives.
REJECT_THRESHOLD = 0.3

_HASH_BYTES = 8
# Candidate thresholds, in bytes saved, for flagging a window. Calibration selects one.
_MARGINS = range(1, 9)
# A word is discriminative if it is this many times more likely in a document of its class ...
_MIN_LIKELIHOOD_RATIO = 10
# ... and covers this many weighted documents. Each selected word decays its documents' weights.
_MIN_SUPPORT = 2
_COVERAGE_DECAY = 0.75
_SKETCH_HASHES = 16
# Weak L2 regularization keeps the weights finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``sample_documents`` and ``sample_bytes`` cap the sample per class."""

    window_words: int = 32
    dictionary_bytes: int = 32 << 10
    sample_documents: int = 5000
    sample_bytes: int = 16 << 20


@dataclass(frozen=True)
class Dictionaries:
    """The two trained compression dictionaries and the window size used to compare them."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def count_windows(self, texts: pa.Array, margins: Sequence[int]) -> np.ndarray:
        """Return each text's word count, then its number of windows saving at least each margin."""
        hashes, offsets = _hash_words(texts)
        n_words = np.diff(offsets)
        n_windows = -(-n_words // self.window_words)
        window_offsets = lengths_to_offsets(n_windows)
        windows = np.zeros((window_offsets[-1], self.window_words), np.uint64)
        windows.reshape(-1)[
            concat_ranges(window_offsets[:-1] * self.window_words, n_words)
        ] = hashes
        # Pad because Zstandard never matches the last bytes, and stores data uncompressed if it
        # shrinks too little.
        windows = np.pad(windows, ((0, 0), (0, 4)))

        savings = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        counts = (
            np.diff(lengths_to_offsets(savings >= margin)[window_offsets])
            for margin in margins
        )
        return np.column_stack([n_words, *counts])


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the ``margin`` that flags a window, and logistic regression weights."""

    dictionaries: Dictionaries
    margin: int
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic; 0 if it is null or has no words.

        Rows are scored independently and without a shuffle, and no other column is read.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            n_words, n_flagged = self.dictionaries.count_windows(texts, [self.margin]).T
            features = _build_features(
                n_words / self.dictionaries.window_words, n_flagged
            )
            return pa.array(
                np.where(n_words > 0, _logistic(features @ self.weights), 0.0)
            )

        return map_texts(score_batch, "double")


def fit(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on ``documents`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Null and other label values are ignored, and conflicting labels resolve to toxic. With no toxic
    examples, including empty input, no text scores high. With many toxic examples and no ordinary
    ones, every text does.
    """
    ship_package(documents.sparkSession)
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(doc_labels)
    sample = materialize(_sample_documents(documents, doc_labels, settings))
    dictionaries = _train_dictionaries(sample, settings)

    def count_windows(texts: pa.Array) -> pa.Array:
        return pa.array(dictionaries.count_windows(texts, _MARGINS).tolist())

    doc_counts = sample.select(
        "toxic", map_texts(count_windows, "array<bigint>").alias("counts")
    )
    rows = sorted([label, *counts] for label, counts in doc_counts.collect())
    matrix = np.array(rows, np.int64).reshape(-1, len(_MARGINS) + 2)
    toxic_prior = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    n_windows = matrix[:, 1] / settings.window_words
    margin, weights = _calibrate(matrix[:, 0], n_windows, matrix[:, 2:], toxic_prior)
    return ToxicityModel(dictionaries, margin, weights)


def _sample_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct texts per class in hash order, up to the document and byte limits."""
    hash_order = [xxhash64("doc_id"), "doc_id"]
    ordinary, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(*hash_order)
        .limit(settings.sample_documents)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(ordinary.union(toxic)), "doc_id"
    )
    texts = texts.filter(octet_length("text") <= settings.sample_bytes)
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(md5("text"))
    )
    distinct_texts = (
        texts.select("toxic", "text").distinct().withColumn("so_far", running_bytes)
    )
    return distinct_texts.filter(col("so_far") <= settings.sample_bytes).drop("so_far")


def _train_dictionaries(sample: DataFrame, settings: ToxicitySettings) -> Dictionaries:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_words(texts)
        return from_bytes(hashes, offsets * _HASH_BYTES, pa.binary())

    def collect_vocabularies(label: int) -> list[np.ndarray]:
        hashed_texts = sample.filter(col("toxic") == label).select(
            map_texts(hash_batch, "binary")
        )
        return _extract_vocabularies(
            np.frombuffer(hashes, np.uint64)
            for (hashes,) in sorted(hashed_texts.collect())
        )

    ordinary = collect_vocabularies(0)
    toxic = collect_vocabularies(1)
    return Dictionaries(
        _train_dictionary(toxic, ordinary, settings.dictionary_bytes),
        _train_dictionary(ordinary, toxic, settings.dictionary_bytes),
        settings.window_words,
    )


def _extract_vocabularies(hashed_texts: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return each text's distinct word hashes, skipping near-duplicates, which add no evidence.

    A text is a near-duplicate if most of its bottom-k sketch of word trigram hashes was seen before.
    """
    seen, vocabularies = set(), []
    for hashes in hashed_texts:
        trigram_hashes = hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]
        sketch = np.unique(trigram_hashes)[:_SKETCH_HASHES].tolist()
        if 2 * len(seen.intersection(sketch)) <= len(sketch):
            vocabularies.append(np.unique(hashes))
        seen.update(sketch)
    return vocabularies


def _train_dictionary(
    target_docs: list[np.ndarray], other_docs: list[np.ndarray], max_bytes: int
) -> bytes:
    """Build up to ``max_bytes`` of raw dictionary content for ``target_docs``.

    Words that are rare in ``other_docs`` are selected greedily by document coverage.
    """
    if not target_docs or not other_docs:
        return b""
    words, word_idx, target_freq = np.unique(
        np.concatenate(target_docs), return_inverse=True, return_counts=True
    )
    other_words = np.sort(np.concatenate(other_docs))
    other_freq = np.searchsorted(other_words, words, "right") - np.searchsorted(
        other_words, words
    )
    expected_freq = (other_freq + 1) * len(target_docs) / (len(other_docs) + 1)
    is_candidate = (target_freq >= _MIN_LIKELIHOOD_RATIO * expected_freq)[word_idx]
    doc_idx = np.repeat(np.arange(len(target_docs)), list(map(len, target_docs)))[
        is_candidate
    ]
    candidates, word_idx = np.unique(word_idx[is_candidate], return_inverse=True)

    doc_weights = np.ones(len(target_docs))
    selected = []
    while len(selected) < min(max_bytes // _HASH_BYTES, len(candidates)):
        support = (
            np.bincount(word_idx, doc_weights[doc_idx]) - expected_freq[candidates]
        )
        support[selected] = 0
        if support.max() < _MIN_SUPPORT:
            break
        selected.append(support.argmax())
        doc_weights[doc_idx[word_idx == selected[-1]]] *= _COVERAGE_DECAY
    return words[candidates[selected]].tobytes()


def _calibrate(
    is_toxic: np.ndarray,
    n_windows: np.ndarray,
    n_flagged: np.ndarray,
    toxic_prior: float,
) -> tuple[int, tuple[float, ...]]:
    """Fit a logistic regression per margin and return the lowest-loss margin and its weights."""
    class_prior = np.where(is_toxic, toxic_prior, 1 - toxic_prior)
    sample_weights = (
        class_prior * len(is_toxic) / np.bincount(is_toxic, minlength=2)[is_toxic]
    )
    # Add one synthetic ordinary document with no flagged windows, as a prior when data is lacking.
    is_toxic = np.append(is_toxic, 0)
    sample_weights = np.append(sample_weights, 1)
    fits = []
    for margin, counts in zip(_MARGINS, n_flagged.T, strict=True):
        features = _build_features(np.append(n_windows, 1), np.append(counts, 0))
        weights = np.zeros(features.shape[1])
        ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
        for _ in range(30):
            probs = _logistic(features @ weights)
            gradient = (
                features.T @ (sample_weights * (probs - is_toxic)) + ridge @ weights
            )
            hessian = (
                features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
            )
            weights -= np.linalg.solve(hessian, gradient)
        loss = sample_weights @ np.logaddexp(
            0, (1 - 2 * is_toxic) * (features @ weights)
        )
        fits.append((loss, margin, tuple(weights.tolist())))
    return min(fits)[1:]


def _build_features(n_windows: np.ndarray, n_flagged: np.ndarray) -> np.ndarray:
    """Return an intercept column and the log count and square-root density of flagged windows."""
    density = np.sqrt(n_flagged / (n_windows + 0.5))
    return np.column_stack([np.ones(len(density)), np.log1p(n_flagged), density])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh64_intdigest, vocab), np.uint64)[words.indices.to_numpy()],
        offsets,
    )


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=6, search_log=4
    )
    # Pad the dictionary because its last bytes are never matched.
    content = dictionary + b"\xff" * 2 * _HASH_BYTES
    zstd_dict = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
