"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm import bpe
from slotcast.llm.tokenizing import WordCache, pack_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.support import get_physical_plan, table, collect_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "é",
    "à",
    "'s",
    "'",
    ".",
    "a",
    "1",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return bpe.BacktrackingEncoder(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    cache = WordCache(encoder.encode_pieces, encoder.encode, capacity=4)
    for _ in range(2):
        assert cache.encode(pa.array(texts)) == pack_ids(
            tokenizer.encode(t).ids for t in texts
        )


def test_splitting_matches_pre_tokenizer_across_code_points(encoder, tokenizer):
    text = "".join(
        f" a{chr(code)}s {chr(code)}'s\n{chr(code)}." for code in range(0x500)
    )
    ids = WordCache(encoder.encode_pieces, encoder.encode).encode(pa.array([text]))
    assert ids == pack_ids([tokenizer.encode(text).ids])


def test_concatenated_tokens_match_reference_encoding(encoder, tokenizer):
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(
            tokenizer.decode([rng.randrange(50_000)]).strip() for _ in range(4)
        )
        assert encoder.encode(text) == tokenizer.encode(text).ids


@pytest.mark.parametrize("unit", ["a", "ab", " ", "\n", "0", "=", "-=", "😀"])
def test_repeated_sequences_match_reference_encoding(encoder, tokenizer, unit):
    for length in [*range(1, 70), 20_001]:
        assert encoder.encode(unit * length) == tokenizer.encode(unit * length).ids


def test_skips_tokens_unreachable_by_merges(tokenizer):
    merges = [["a", "b"], ["b", "c"], ["a", "bc"], ["a", "a"], ["aa", "a"]]
    vocabulary = ["a", "b", "c", *map("".join, merges)]
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {t: n for n, t in enumerate(vocabulary)},
        "merges": merges,
    }
    bpe_encoder = bpe.BacktrackingEncoder(config)
    reference = Tokenizer.from_str(json.dumps(config))
    for text in map("".join, product("abc", repeat=7)):
        assert bpe_encoder.encode(text) == reference.encode(text).ids


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, tokenizer_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, generate_text(random.Random(2), 10**5)),
    ]

    result = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer_path), tokenizer_path
    )

    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert collect_tuples(result, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )
    assert collect_tuples(
        bpe.encode_and_decode(documents(spark, rows), tokenizer_path)
    ) == collect_tuples(result)
    assert "Exchange" not in get_physical_plan(result)


def test_decodes_arbitrary_and_invalid_token_ids(spark, tokenizer, tokenizer_path):
    rng = random.Random(3)
    id_sequences = [[rng.randrange(300) for _ in range(12)] for _ in range(200)]
    rows = [
        *enumerate(id_sequences),
        (-1, None),
        (-2, []),
        (-3, [64, None, -5, 999_999, 65]),
    ]

    decoded = bpe.decode(
        table(spark, "n int, token_ids array<int>", rows), tokenizer_path
    )

    expected = [
        (-3, "ab"),
        (-2, ""),
        (-1, ""),
        *enumerate(map(tokenizer.decode, id_sequences)),
    ]
    assert collect_tuples(decoded, "n", "decoded") == expected


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert not collect_tuples(
        bpe.decode(bpe.encode(documents(spark, []), tokenizer_path), tokenizer_path)
    )


def test_rejects_unsupported_tokenizer(spark, tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="a normalizer"):
        bpe.encode(documents(spark, []), str(tmp_path / "lower.json"))
