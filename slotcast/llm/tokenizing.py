"""Shared utilities for byte-level encoders: tokenizer loading and per-word token id caching."""

import json
import os
import struct
from codecs import charmap_decode
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from slotcast.functions.text import WHITE_SPACE
from slotcast.llm.batches import as_bytes, from_bytes
from slotcast.shipping import ship_package
from slotcast.sources.files import Folder

ID_TYPE = np.dtype("<u4")

# A byte-level vocabulary maps each byte to its Latin-1 character. Whitespace and non-printable
# bytes map to code points starting at U+0100 instead.
_BLANK_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(0x100 + _BLANK_BYTES.index(byte) if byte in _BLANK_BYTES else byte)
    for byte in range(256)
)

NEVER_MERGED = BYTE_ALPHABET[0xFF]

# Large enough to amortize the cache's per-call overhead.
TEXT_BYTES_PER_BATCH = 8 << 20

# Latin and Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Punctuation that rarely appears in added tokens.
_PUNCTUATION = "!\"#$%&'()*+,.:;=?@"


def _byte_mask(members: Iterable[int], size: int = 256) -> np.ndarray:
    return np.isin(np.arange(size), list(members))


_IS_BLANK = _byte_mask(ord(c) for c in WHITE_SPACE if c.isascii())
_IS_PUNCTUATION = _byte_mask(_PUNCTUATION.encode())
# Two bytes suffice to classify the character before a boundary, and one the character after it.
_LETTERS = [chr(code).encode() for code in range(0x500) if chr(code).isalpha()]
_IS_WORD_START = _byte_mask(
    {letter[0] for letter in _LETTERS} - set(WHITE_SPACE.encode())
)
_IS_LETTER_SUFFIX = _byte_mask((int.from_bytes(letter) for letter in _LETTERS), 1 << 16)
_IS_LETTER_SUFFIX |= np.tile(_IS_LETTER_SUFFIX[:256], 256)
_IS_MULTIBYTE_SPACE_SUFFIX = _byte_mask(
    (int.from_bytes(c.encode()[-2:]) for c in WHITE_SPACE if not c.isascii()), 1 << 16
)


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a byte-level BPE tokenizer's JSON definition, read from a local path or URL.

    Raises ValueError for any setting that this package's encoders cannot reproduce exactly.
    """
    folder, name = os.path.split(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    definition = Folder(spark, folder).read(name).decode()
    if unsupported := _unsupported_settings(json.loads(definition)):
        raise ValueError(
            f"{name} is not a plain byte-level BPE: it has {', '.join(unsupported)}"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(definition)


def _unsupported_settings(definition: dict) -> list[str]:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "another model": model.get("type") != "BPE" or any(map(model.get, bpe_options)),
        "a normalizer": definition.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "merges that no UTF-8 text makes": NEVER_MERGED in str(model.get("merges")),
        "added tokens that reach across words": any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(WHITE_SPACE + _PUNCTUATION)
            for token in definition["added_tokens"]
        ),
    }
    return [setting for setting, is_present in checks.items() if is_present]


class WordCache:
    """Encodes texts word by word, caching the token ids of each distinct word.

    Texts are split only where the byte-level pre-tokenizer always splits, so the ids match those
    of the whole text. Plain words, which it would not split further, are mapped to the byte-level
    alphabet and batched to ``encode_pieces``; all others go to ``encode_text``. Once the cache
    exceeds ``capacity`` words, the more recently added half, holding the rarer words, is evicted.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.Array],
        encode_text: Callable[[str], list[int]],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._encode_text = encode_text
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pack_ids([])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as bytes. Every call rehashes all cached words."""
        if len(self._words) > self._capacity:
            retained = slice(self._capacity // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        data, text_offsets = as_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, from_bytes(data, word_offsets, pa.string())]
        )
        words = words.dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._words = words.dictionary

        ids, id_offsets = as_bytes(self._ids.take(words.indices[n_cached:]))
        return from_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)], pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lines, _ = as_bytes(
            pc.binary_join_element_wise(words.filter(is_plain), "", "\n")
        )
        byte_level_text, _ = charmap_decode(lines.tobytes(), "strict", BYTE_ALPHABET)
        plain_ids = self._encode_pieces(
            byte_level_text.split(BYTE_ALPHABET[ord("\n")])[:-1]
        )
        other_ids = pack_ids(
            map(self._encode_text, words.filter(~is_plain).to_pylist())
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)


def pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids as little-endian uint32 bytes."""
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary()
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before whitespace, after a single newline and before punctuation
    that follows a letter.
    """

    def two_bytes_before(positions: np.ndarray) -> np.ndarray:
        return data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]

    is_space = np.frombuffer(data.tobytes().translate(_IS_BLANK), bool)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    space_starts = space_starts[
        ~_IS_MULTIBYTE_SPACE_SUFFIX[two_bytes_before(space_starts)]
    ]
    line_starts = space_starts[data[space_starts] == ord("\n")] + 1
    punct_offsets = np.flatnonzero(is_punctuation[1:]) + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[space_starts] = True
    is_boundary[line_starts[_IS_WORD_START[data.take(line_starts, mode="clip")]]] = True
    is_boundary[punct_offsets[_IS_LETTER_SUFFIX[two_bytes_before(punct_offsets)]]] = (
        True
    )
    return np.flatnonzero(is_boundary)
