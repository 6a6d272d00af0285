"""End-to-end pipeline tests on a synthetic corpus with toxic, duplicate and contaminated documents."""

import random

import pytest

import corpus_pipeline
from slotcast.llm.tables import TABLES, read_corpus_table
from slotcast.sources.storage import materialize
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import table, collect_tuples


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, TABLES[name], tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(1)
    benchmark_items = [generate_text(rng, 30) for _ in range(20)]
    clean_docs = {n: generate_text(rng, 200) for n in range(200)} | {
        200: generate_text(rng, 50_000),
        201: None,
    }
    # "gronk" is a synthetic toxic term used only in this test.
    toxic_docs = {
        n: f"{generate_text(rng, 60)} gronk {generate_text(rng, 60)} gronk"
        for n in range(300, 340)
    }
    duplicate_docs = {
        400: clean_docs[0],
        401: clean_docs[1].upper(),
        402: f"{clean_docs[200]} more",
        403: "",
    }
    contaminated_docs = {
        500: f"{generate_text(rng, 99)} {benchmark_items[3]} {generate_text(rng, 99)}",
        501: benchmark_items[4],
    }
    labels = [(n, None, 0) for n in range(100)] + [
        (n, None, 1) for n in range(300, 320)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            *(clean_docs | toxic_docs | duplicate_docs | contaminated_docs).items(),
            (7, clean_docs[7]),
        ],
        labels=labels,
        benchmark=enumerate(benchmark_items),
    )
    return corpus_dir, clean_docs, [toxic_docs, duplicate_docs, contaminated_docs]


def test_each_filter_drops_only_expected_documents(spark, planted):
    corpus_dir, _, drops_by_stage = planted
    docs = add_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    for (_, stage), expected_drops in zip(corpus_pipeline.STAGES, drops_by_stage):
        filtered_docs = materialize(stage(spark, docs, corpus_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert set(collect_tuples(filtered_docs)) == {
            row for row in collect_tuples(docs) if row[0] not in expected_drops
        }
        docs = filtered_docs


def test_encodes_each_retained_document_once(spark, planted, tokenizer):
    corpus_dir, clean_docs, _ = planted
    encoded = {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in clean_docs.items()
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    assert collect_tuples(corpus_pipeline.run(spark, corpus_dir)) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)))
