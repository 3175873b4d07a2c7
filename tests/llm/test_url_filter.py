"""Tests for URL filter rules and the trained classifier. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, crc32

from fundloom.llm.queries import URL_RULES
from fundloom.llm.url_filter import UrlModel, classify_urls, load_seed_examples, train
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows

BLOCK_ALL_MODEL = UrlModel((0.0,), 1.0)


def make_urls(spark, urls):
    return table(spark, "url string", zip(urls))


def test_parses_urls_and_applies_rules(spark):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "https://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "block"),
        ("http://internet/", "internet", "/", None, "block"),
        ("x://É.org/fr/a://b#c", "É.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://a.org:80/fr/", "a.org:80", "/fr/", None, "block"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "block"),
        ("example.org/fr/", "", "", None, "block"),
        *[(None, "", "", None, "block")] * 2,
        ("", "", "", None, "block"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            make_urls(spark, (case[0] for case in cases)), "Verdict"
        ),
        BLOCK_ALL_MODEL,
        URL_RULES,
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_breaks_rule_length_ties_by_longer_host(spark):
    classified_df = classify_urls(
        make_urls(spark, ["http://a.org/bb"]),
        BLOCK_ALL_MODEL,
        {"org/bb": "block", "a.org/": "allow"},
    )
    assert classified_df.first().rule == "a.org/"
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(make_urls(spark, []), BLOCK_ALL_MODEL, {"org/": "maybe"})


def test_seed_model_classifies_unseen_sites(spark):
    blocked = "grand-casino.test/ pills-for-cheap.test/7 best.porn.test/xxx x.test/poker-bets spam-links.test/".split()
    allowed = "river-museum.test/ physics-notes.test/7 www.baking.test/recipes qzv.test/ blog.tom.test/en/12".split()
    classified_df = classify_urls(
        make_urls(spark, (f"https://{url}" for url in blocked + allowed)),
        train(load_seed_examples(spark)),
    )
    expected = {
        f"https://{url}": "block" if url in blocked else "allow"
        for url in blocked + allowed
    }
    assert dict(as_tuples(classified_df.select("url", "verdict"))) == expected
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_accuracy_on_held_out_seed_examples(spark):
    examples = load_seed_examples(spark)
    is_held_out = crc32("url") % 4 == 0
    classified_df = classify_urls(
        examples.filter(is_held_out), train(examples.filter(~is_held_out))
    )
    assert (
        classified_df.agg(
            avg(((col("verdict") == "block") == col("blocked")).cast("int"))
        ).first()[0]
        >= 0.75
    )


def test_handles_insufficient_training_data_and_empty_table(spark):
    single_class_rows = [
        ("http://a/", True),
        ("http://a/", True),
        (None, False),
        ("http://b/", None),
    ]
    for rows, verdict in (([], "allow"), (single_class_rows, "block")):
        model = train(
            with_conflicting_columns(table(spark, "url string, blocked boolean", rows))
        )
        assert (
            classify_urls(make_urls(spark, ["http://c/"]), model).first().verdict
            == verdict
        )
    assert classify_urls(make_urls(spark, []), model).isEmpty()
