"""Tests for compression-distance toxicity scoring, evaluated on held-out documents."""

import random
from zlib import crc32

import pytest

from slotcast.llm import toxicity
from slotcast.llm.toxicity import REJECT_THRESHOLD, ToxicitySettings
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_physical_plan, table, collect_tuples

# Synthetic insults. Some differ from non-toxic words by a single letter.
INSULTS = ["gronk", "blarf", "snerd", "bax", "dibax", "vörk", "zzt", "bababa"]


def generate_toxic_text(rng: random.Random, n_words: int) -> str:
    words = generate_text(rng, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def generate_corpus(seed: int, size: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    generators = [
        (generate_toxic_text, 1) if n % 8 == 0 else (generate_text, 0)
        for n in range(size)
    ]
    return [
        (n, generate(rng, rng.randrange(5, 400)), label)
        for n, (generate, label) in enumerate(generators)
    ]


def fit(spark, rows, settings=ToxicitySettings()):
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(row[0], row[2]) for row in rows]
    )
    return toxicity.fit(
        documents(spark, [row[:2] for row in rows]), labels_df, settings
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score().alias("score")
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    return [score for _, score in collect_tuples(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    base_text = generate_toxic_text(random.Random(9), 3000)
    near_duplicates = [(2000 + n, f"{base_text} {n}", 1) for n in range(50)]
    edge_cases = [
        (None, "gronk", 0),
        (3000, None, 1),
        (3001, "", 0),
        (3002, "gronk", None),
    ]
    return fit(
        spark,
        [
            *generate_corpus(1, 800),
            *generate_corpus(1, 20),
            *near_duplicates,
            *edge_cases,
        ],
    )


def test_classifies_held_out_documents(spark, model):
    _, texts, labels = zip(*generate_corpus(2, 800))
    assert (
        tuple(score >= REJECT_THRESHOLD for score in score_texts(spark, model, texts))
        == labels
    )


def test_scores_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, 200_000)
    toxic_texts = [
        "GRONK!",
        "you “Vörk”, you",
        f"{long_text} {generate_toxic_text(rng, 1000)}",
    ]

    scores = score_texts(spark, model, [*EDGE_CASE_TEXTS, long_text, *toxic_texts])

    assert scores[:4] == [0.0] * 4
    assert (
        max(scores[: -len(toxic_texts)])
        < REJECT_THRESHOLD
        <= min(scores[-len(toxic_texts) :])
    )
    assert max(scores) <= 1


def test_fit_on_bounded_sample_is_order_independent(spark):
    rows = generate_corpus(4, 800)
    settings = ToxicitySettings(sample_documents=90, sample_bytes=50_000)
    forward_model = fit(spark, rows, settings)
    reversed_model = fit(spark, rows[::-1], settings)
    assert forward_model == reversed_model
    assert forward_model.dictionaries.toxic


@pytest.mark.parametrize(
    "rows", [[], [(1, "kind words", 0)], [(1, "unlabelled", None)]]
)
def test_rejects_nothing_when_trained_without_toxic_examples(spark, rows):
    fitted_model = fit(spark, rows)
    assert (
        max(score_texts(spark, fitted_model, ["gronk", "kind words", None]))
        < REJECT_THRESHOLD
    )
    assert score_texts(spark, fitted_model, []) == []
