"""Store a corpus as one token id stream in grammar-compressed shards with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per run of whole documents:
its ``part`` (the partition file), its ``offset`` in that part, its ``n_tokens``, its document ids
and lengths, and its Re-Pair grammar. ``parts`` holds each part's start offset in the stream.
"""

import os
from collections.abc import Iterator
from dataclasses import fields
from functools import lru_cache
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from slotcast.llm.batches import (
    as_bytes,
    bounded_slices,
    from_bytes,
    lengths_to_offsets,
    sanitize_text,
)
from slotcast.llm.grammar import Grammar
from slotcast.llm.tokenizing import (
    ID_TYPE,
    NEVER_MERGED,
    TEXT_BYTES_PER_BATCH,
    WordCache,
    pack_ids,
    broadcast_tokenizer,
)
from slotcast.shipping import ship_package

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
    | dict.fromkeys(_GRAMMAR_FIELDS, pa.binary())
)
# Rows are about 1 MB each, so Parquet must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_PIECES_PER_CALL = 128


class TokenStore:
    """A token store at ``path``. Ids are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ship_package(spark)
        self._spark, self._path = spark, path

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_token_id: int,
        max_shard_tokens: int = 800_000,
    ) -> Self:
        """Tokenize each full ``text``, append ``eos_token_id`` and write in ``doc_id`` order.

        A shard holds up to ``max_shard_tokens`` ids, or a single longer document. Null text is
        treated as empty. Null ``doc_id`` values sort first, and rows with a duplicate ``doc_id``
        are all stored, ordered by text. Empty input produces an empty store. An existing store is
        never overwritten.
        """
        spark = documents.sparkSession
        definition = broadcast_tokenizer(spark, tokenizer_path)

        def compress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            location = {"part": TaskContext.get().partitionId(), "offset": 0}
            for encoded in _encode(batches, _encoder(definition.value), eos_token_id):
                for rows in bounded_slices(
                    encoded["ids"], max_shard_tokens * ID_TYPE.itemsize
                ):
                    shard = _build_shard(encoded[rows])
                    yield pa.RecordBatch.from_pylist([location | shard], _SHARD_SCHEMA)
                    location["offset"] += shard["n_tokens"]

        texts = documents.select(col("doc_id").cast("bigint"), "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        shards = sorted_texts.withColumn("text", sanitize_text())
        shards = shards.mapInArrow(compress_partition, from_arrow_schema(_SHARD_SCHEMA))
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

        store = cls(spark, path)
        part_sizes = (
            store._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{path}/parts"
        )
        return store

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the stream."""
        parts = self._spark.read.schema("part int, part_start bigint")
        # Safe to broadcast: at most one part per shuffle partition, regardless of corpus size.
        parts = broadcast(parts.parquet(f"{self._path}/parts"))
        joined = self._stored_shards().join(parts, "part")
        return joined.selectExpr(
            "part_start + offset AS start", "* EXCEPT (part_start, offset)"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``."""

        def decompress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _open_shards(batches):
                offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
                ids = grammar.extract(0, shard["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": from_bytes(ids, offsets * ID_TYPE.itemsize, pa.binary()),
                    }
                )

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self.shards().mapInArrow(decompress_partition, schema)

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard.

        The range is clipped to the bounds of the stream.
        """

        def extract_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _open_shards(batches):
                ids = grammar.extract(shard["first"], shard["end"]).tobytes()
                yield pa.record_batch(
                    {"start": [shard["start"] + shard["first"]], "ids": [ids]}
                )

        ranges = self.shards().select(
            "start",
            greatest(start - col("start"), lit(0)).alias("first"),
            least(stop - col("start"), "n_tokens").alias("end"),
            *_GRAMMAR_FIELDS,
        )
        return ranges.where("first < end").mapInArrow(
            extract_ranges, "start bigint, ids binary"
        )

    def _stored_shards(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self._path}/shards"
        )


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordCache:
    # Spark allocates one core per task, but tokenizers defaults to one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    bpe = Tokenizer(tokenizer.model)
    separator_id = tokenizer.token_to_id(NEVER_MERGED)

    def encode_pieces(pieces: list[str]) -> pa.Array:
        """Encode many pieces per tokenizer call, separated by a byte that BPE never merges."""
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        chunks = (
            NEVER_MERGED.join([*pieces[i : i + _PIECES_PER_CALL], ""]) for i in starts
        )
        encoded = (
            bpe.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        offsets = np.append(
            0, np.flatnonzero(ids == separator_id) - np.arange(len(pieces))
        )
        return from_bytes(
            ids[ids != separator_id], offsets * ID_TYPE.itemsize, pa.binary()
        )

    return WordCache(
        encode_pieces, lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: WordCache, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    packed_eos = pack_ids([[eos_token_id]])[0]
    for batch in batches:
        for rows in bounded_slices(batch["text"], TEXT_BYTES_PER_BATCH):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"][rows]), packed_eos, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})


def _build_shard(documents: pa.RecordBatch) -> dict:
    ids, offsets = as_bytes(documents["ids"])
    return {
        "n_tokens": len(ids) // ID_TYPE.itemsize,
        "doc_ids": documents["doc_id"].to_pylist(),
        "doc_lengths": np.diff(offsets) // ID_TYPE.itemsize,
    } | Grammar.compress(ids.view(ID_TYPE)).to_columns()


def _open_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_columns(
                *(shard[name] for name in _GRAMMAR_FIELDS)
            )
