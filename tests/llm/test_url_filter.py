"""Tests for URL rules on hand-written cases and for the URL classifier on held-out URLs."""

import random

import pytest

from slotcast.llm import url_filter
from slotcast.llm.jobs import URL_RULES
from tests.llm.support import sort_rows, generate_text, add_conflicting_columns
from tests.support import get_physical_plan, collect_records, table, collect_tuples

# All URLs are synthetic.
CASES = [
    (None, "", "", None, None),
    ("", "", "", None, None),
    ("example.com/en/1", "", "", None, None),
    ("http://example.com", "example.com", "", None, None),
    ("http://com/", "com", "/", "com/", "allow"),
    (
        "http://A.Example.COM/en/x?y#z",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://a.net?u=http://b.net/es/", "a.net", "", None, None),
    ("http://É.net/fr/a\nb#/", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
    ("http://internet/es/", "internet", "/es/", None, None),
]


def generate_labelled_urls(seed: int, size: int) -> list[tuple[str, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(size):
        domain = generate_text(rng, 2).replace(" ", "")
        path = generate_text(rng, 3).replace(" ", "/")
        rows += [
            (f"https://{domain}.example/{path}", "allow"),
            (f"https://{domain}.example/history-of-the-casino/{path}", "allow"),
            (f"https://{domain}casino{rng.randrange(99)}.example/{path}", "block"),
            (f"https://{domain}.example/{path}/cheap-pills", "block"),
        ]
    return rows


def fit(spark, rows, **settings):
    training_df = add_conflicting_columns(
        table(spark, "url string, verdict string", rows)
    )
    return url_filter.fit(training_df, **settings)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "block"),
        ("http://a.example/", None),
        ("http://b.example/", "maybe"),
    ]
    return fit(
        spark,
        [*generate_labelled_urls(1, 200), *generate_labelled_urls(1, 20), *edge_cases],
        max_examples=300,
    )


def test_applies_longest_matching_rule(spark):
    pages_df = table(
        spark, "url string, host int, rule int", [case[:1] for case in CASES]
    )
    result_df = url_filter.apply_rules(pages_df, URL_RULES)
    assert collect_tuples(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)


def test_model_classifies_held_out_urls_and_distinguishes_host_from_path(spark, model):
    held_out = generate_labelled_urls(2, 100)
    result_df = url_filter.classify_urls(
        table(spark, "url string", held_out), [], model
    )
    assert collect_tuples(result_df, "url", "verdict") == sorted(held_out)
    assert "Exchange" not in get_physical_plan(result_df)


def test_rules_override_model_and_edge_cases_get_a_verdict(spark, model):
    urls = [case[0] for case in CASES] * 2 + [
        "http://casino1.com/",
        f"http://a.b/{'é' * 200_000}",
    ]
    pages_df = add_conflicting_columns(
        table(spark, "page bigint, url string", enumerate(urls))
    )

    results = sorted(
        collect_records(url_filter.classify_urls(pages_df, URL_RULES, model)),
        key=lambda row: row["page"],
    )

    assert [(row["url"], row["features"]) for row in results] == [
        (url, "clash") for url in urls
    ]
    assert all(
        row["verdict"] in ("allow", "block") and 0 <= row["score"] <= 1
        for row in results
    )
    assert (results[-2]["verdict"], results[-2]["score"] > 0.5) == ("allow", True)


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("x://y", "block")], "block")]
)
def test_insufficient_training_data_gives_constant_verdict(spark, examples, verdict):
    constant_model = fit(spark, examples)
    for urls in ([], [("http://a.example/",)]):
        result_df = url_filter.classify_urls(
            table(spark, "url string", urls), URL_RULES, constant_model
        )
        assert collect_tuples(result_df, "verdict") == [(verdict,)] * len(urls)
