"""Jobs that run each corpus operator on a full table in a data folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    count,
    crc32,
    format_string,
    isnotnull,
    lit,
    sha2,
    size,
    struct,
    zeroifnull,
)

from slotcast.llm import bpe, embedding_dedup, simhash, toxicity, url_filter
from slotcast.llm.chat import render_perspectives
from slotcast.llm.decontamination import find_leaks
from slotcast.llm.license_templates import BASE_PHRASES
from slotcast.llm.licenses import scan_licenses
from slotcast.llm.sharding import assign_shards
from slotcast.llm.tables import read_corpus_table
from slotcast.llm.token_store import TokenStore
from slotcast.llm.tokenizing import default_tokenizer
from slotcast.llm.url_filter import ALLOW, BLOCK, Rule
from slotcast.operators.joins import lookup_join
from slotcast.sources.storage import materialize, output_folder

END_OF_DOCUMENT = 2
N_SHARDS = 40
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes, with their word positions.

    The base columns count only the plain names of the MIT, Apache and GNU licenses; ``labels``,
    ``score`` (the highest span score, or 0) and ``spans`` cover all templates.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
        "spans",
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each one."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = output_folder(spark, out_dir, "tokens")
    store = TokenStore.write(
        documents, path, tokenizer or default_tokenizer(), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and most complete match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    top_leak = F.max(struct("share", "item_id", "kind", "near_word")).alias("leak")
    leaks_by_doc = materialize(
        leaks.groupBy("doc_id").agg(count("*").alias("n_items"), top_leak)
    )
    return lookup_join(documents.select("doc_id"), leaks_by_doc, "doc_id").select(
        "doc_id",
        isnotnull("leak").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("leak.share").alias("share"),
        *("leak.item_id", "leak.kind", "leak.near_word"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95, keeping the first per cluster."""
    return embedding_dedup.near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts together."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    return sharded.select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(documents, tokenizer or default_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit(documents, labels.filter(~is_held_out))
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 3."""
    clustered = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to a model trained on rule-labeled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with loss masks."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")
