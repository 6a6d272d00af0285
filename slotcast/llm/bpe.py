"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. So instead of applying merges, the encoder takes the longest token at each
position, found by an Aho-Corasick automaton, and falls back to shorter ones until one is compatible
with the previous token. It backtracks from each position at most once, so it runs in linear time.
"""

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from slotcast.llm.batches import as_bytes, from_bytes, map_texts, lengths_to_offsets
from slotcast.llm.tokenizing import (
    BYTE_ALPHABET,
    ID_TYPE,
    TEXT_BYTES_PER_BATCH,
    WordCache,
    pack_ids,
    broadcast_tokenizer,
)

_NO_TOKEN = -1
_NO_MERGE_RANK = 1 << 62
_MAX_TABLED_PAIRS = 200_000
_DECODE_BATCH_SIZE = 128


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each full ``text`` into ``token_ids``, replacing any column of that name.

    Null and empty texts produce no tokens. Added tokens in a text map to their own ids, and no
    extra tokens are inserted. Rows are independent, so there is no shuffle and duplicates are kept.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _to_ids(texts, definition.value)

    return documents.withColumn(
        "token_ids", map_texts(encode_batch, "array<int>", TEXT_BYTES_PER_BATCH)
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into the text column ``decoded``, replacing any column of that name.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _to_bytes(id_lists, definition.value)

    decoded = arrow_udf(decode_batch, "binary")(col("token_ids").cast("array<int>"))
    return df.withColumn("decoded", make_valid_utf8(decoded.cast("string")))


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to save a round trip to Python."""
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = _to_ids(texts, definition.value)
        return pa.StructArray.from_arrays(
            [ids, _to_bytes(ids, definition.value)], ["ids", "bytes"]
        )

    ids_and_bytes = map_texts(
        encode_and_decode_batch, "ids array<int>, bytes binary", TEXT_BYTES_PER_BATCH
    )
    encoded = documents.withColumn("token_ids", ids_and_bytes)
    decoded = make_valid_utf8(col("token_ids.bytes").cast("string"))
    return encoded.withColumns({"token_ids": col("token_ids.ids"), "decoded": decoded})


class BacktrackingEncoder:
    """A BPE encoder for one tokenizer definition. Token strings use the byte-level alphabet."""

    def __init__(self, definition: dict) -> None:
        vocabulary = definition["model"]["vocab"]
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Maps each merged token to (rank, left, right). Single-byte tokens have no entry.
        self._origin: dict[int, tuple[int, int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        for rank, merge in enumerate(definition["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            # A merge is unreachable if an earlier merge always consumes part of its inputs.
            if left in tokens and right in tokens and self._survive_together(*pair):
                tokens[left + right] = vocabulary[left + right]
                self._origin[vocabulary[left + right]] = (rank, *pair)
                self._rank[pair] = rank
        self._compatible = lru_cache(_MAX_TABLED_PAIRS)(self._survive_together)

        self._length = {token: len(text) for text, token in tokens.items()}
        self._shorter: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        for text, token in tokens.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (tokens[p] for p in prefixes if p in tokens), _NO_TOKEN
            )
            self._automaton.add_word(text, (len(text) - 1, token))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode a single text into token ids."""
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece, _ in self._split(part):
                    ids += self._encode_piece(piece)
        return ids

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Encode pieces that are already fully pre-tokenized into packed token ids."""
        return pack_ids(map(self._encode_piece, pieces))

    def _encode_piece(self, piece: str) -> list[int]:
        token_length = self._length
        longest_prefix = self._shorter
        is_compatible = self._compatible
        size = len(piece)
        # Matches are ordered by end position, so the last match for each start is the longest.
        next_candidate = [_NO_TOKEN] * size
        for end, (end_offset, token) in self._automaton.iter(piece):
            next_candidate[end - end_offset] = token

        ids, position = [], 0
        while position < size:
            token = next_candidate[position]
            if token == _NO_TOKEN:
                position -= token_length[ids.pop()]
                continue
            next_candidate[position] = longest_prefix[token]
            if not ids or is_compatible(ids[-1], token):
                ids.append(token)
                position += token_length[token]
        return ids

    def _survive_together(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of two tokens as that same pair.

        Their merges are undone in reverse order. At each step, the pair across the boundary must
        not have a merge that precedes the one that consumes either of its tokens.
        """
        rank_limit = _NO_MERGE_RANK
        while self._rank.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, inner_left = self._origin.get(left, (-1, left, left))
            right_rank, inner_right, _ = self._origin.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one across the boundary would win a tie.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


def _to_ids(texts: pa.Array, definition: str) -> pa.Array:
    ids, offsets = as_bytes(_encoder(definition).encode(texts))
    return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, ids.view(np.int32))


def _to_bytes(id_lists: pa.Array, definition: str) -> pa.Array:
    table = _offset_table(definition)
    decoded = []
    for batch in (
        id_lists[i : i + _DECODE_BATCH_SIZE]
        for i in range(0, len(id_lists), _DECODE_BATCH_SIZE)
    ):
        ids = batch.flatten().fill_null(_NO_TOKEN).to_numpy().view(np.uint32)
        data, offsets = as_bytes(table.take(np.minimum(ids, len(table) - 1)))
        row_offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        decoded.append(from_bytes(data, offsets[row_offsets], pa.binary()))
    return pa.concat_arrays(decoded)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordCache:
    encoder = BacktrackingEncoder(json.loads(definition))
    return WordCache(encoder.encode_pieces, encoder.encode)


@lru_cache(maxsize=1)
def _offset_table(definition: str) -> pa.Array:
    """Build a contiguous lookup table of token bytes indexed by id, with a trailing empty entry."""
    parsed = json.loads(definition)
    vocab_items = parsed["model"]["vocab"].items()
    tokens = {
        token: bytes(map(BYTE_ALPHABET.index, text)) for text, token in vocab_items
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in parsed["added_tokens"]
    }
    return pa.array(
        [tokens.get(token, b"") for token in range(max(tokens) + 2)], pa.large_binary()
    )
