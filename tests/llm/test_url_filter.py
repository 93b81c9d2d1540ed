"""Tests for URL rules on hand-picked cases and for the tree model's holdout accuracy. All hosts are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.queries import URL_RULES
from shoptrail.llm.url_filter import (
    Rule,
    SuffixStatistics,
    fit_url_model,
    classify_urls,
    label_by_host_words,
    lexical_features,
    url_parts,
)
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"

CASES = {
    "https://A.Example.NET/en/1?x=/de/#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://www.example.com/de/": (
        "www.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://É.planet/a://b.net/\n": ("É.planet", "/a://b.net/\n", None, "allow"),
    "://x.org/fr/"
    + "long/" * 20_000: ("x.org", "/fr/" + "long/" * 20_000, "org/fr/", "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(seed):
    """Yield (url, blocked) pairs. Blocked URLs have a bad suffix, a random hex host or many query parameters."""
    rng = random.Random(seed)
    for _ in range(600):
        kind, name = rng.choice(
            ["good"] * 3 + ["suffix", "host", "parameters"]
        ), generate_text(rng, 1)
        host = f"{rng.getrandbits(64):x}" if kind == "host" else name
        query = "&".join(
            f"p{i}={rng.randrange(99)}"
            for i in range(rng.randrange(3) + 5 * (kind == "parameters"))
        )
        yield f"https://{host}.{'invalid' if kind == 'suffix' else 'example'}/{name}?{query}", kind != "good"


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_corpus_df(
            spark, [*generate_labelled_urls(1), (None, True), ("x", None)], LABELLED
        ),
        max_rows=500,
    )


def test_longest_matching_rule_takes_precedence(spark):
    allow_all_model = fit_url_model(create_df(spark, [], LABELLED))
    classified_rows = collect_sorted_rows(
        classify_urls(
            create_corpus_df(spark, enumerate(CASES), PAGES), URL_RULES, allow_all_model
        )
    )
    assert [row[1:5] for row in classified_rows] == list(CASES.values())


def test_model_classifies_unseen_urls_without_udfs(spark, model):
    urls, labels = zip(*generate_labelled_urls(2))
    classified_df = classify_urls(
        create_df(spark, enumerate(urls), PAGES).repartition(2), [], model
    )
    assert "UDF" not in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)
    assert sum(
        (row[4] == "block") == label
        for row, label in zip(collect_sorted_rows(classified_df), labels)
    ) > 0.98 * len(urls)


def test_scores_all_edge_case_and_duplicate_rows(spark, model):
    rows = [(None, url) for url in [*CASES, *CASES]]
    scores = [
        row[-1]
        for row in collect_sorted_rows(
            classify_urls(create_corpus_df(spark, rows, PAGES), URL_RULES, model)
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert classify_urls(create_corpus_df(spark, [], PAGES), URL_RULES, model).isEmpty()


def test_allow_rule_overrides_block_all_model(spark):
    block_all_model = fit_url_model(
        create_df(spark, [("http://a.example/", True)], LABELLED)
    )
    pages_df = create_df(
        spark, enumerate(["http://a.example/", "http://b.example/"]), PAGES
    )
    assert [
        row[4]
        for row in collect_sorted_rows(
            classify_urls(pages_df, [Rule("allow", "A.example")], block_all_model)
        )
    ] == ["allow", "block"]
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "example")


def test_extracts_lexical_features(spark):
    url = "http://aa-1.test/x/y/?p=12&q=z#top"
    parts_df = spark.range(1).withColumns(url_parts(F.lit(url)))
    row = parts_df.withColumns(
        lexical_features(SuffixStatistics(0.1, {"test": 0.7}, {}))
    ).first()
    entropy = -sum(
        url.count(char) / len(url) * math.log2(url.count(char) / len(url))
        for char in set(url)
    )
    assert (row.host_length, row.host_depth, row.path_depth, row.host_hyphens) == (
        9,
        2,
        2,
        1,
    )
    assert (
        row.parameters,
        row.numeric_parameters,
        row.suffix_block_rate,
        row.suffix_share,
    ) == (2, 1, 0.7, 0)
    assert (row.host_digit_ratio, row.url_entropy) == pytest.approx((1 / 9, entropy))


def test_seed_labels_match_only_whole_words_in_host(spark):
    cases = {
        "http://CASINO-7.example/": True,
        "http://alphabets.example/casino": False,
        None: False,
    }
    assert (
        dict(
            collect_sorted_rows(
                label_by_host_words(create_df(spark, enumerate(cases), PAGES))
            )
        )
        == cases
    )
