"""Corpus preprocessing: toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Null and
empty texts pass both filters, are treated as duplicates of each other and produce no tokens. Rows
that share an id are deduplicated and decontaminated together, and rows with a null id are dropped
during deduplication. Extra columns are preserved until encoding. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from slotcast.llm import bpe, simhash, toxicity
from slotcast.llm.decontamination import remove_leaks
from slotcast.llm.tables import read_corpus_table
from slotcast.llm.tokenizing import default_tokenizer
from slotcast.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop all documents it rejects."""
    model = toxicity.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < toxicity.REJECT_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the first document in each cluster."""
    return simhash.deduplicate(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether the round trip is lossless."""
    return bpe.encode_and_decode(docs, default_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        expr("decoded = coalesce(text, '')").alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
