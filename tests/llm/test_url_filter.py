from urllib.parse import urlsplit

import pytest

from blotter.llm.bloom import BlockedBloomFilter, bloom_join
from blotter.llm.queries import SITE_RULES, read_table, create_site_rules, url_verdicts
from blotter.llm.url_filter import canonical_url, classify_urls
from blotter.session import settings
from tests.llm.support import with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, get_query_plan, rows_of

# All URLs are synthetic test data.
VERDICT_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("https://notexample.net/en/x", "notexample.net", "/en/x", "net/", "block"),
    ("https://example.net?to=http://example.org/fr/", "example.net", "", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://a.b.example.com/de/",
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.org/fr/listed", "example.org", "/fr/listed", "org/fr/", "allow"),
    (
        "https://www.example.org/listed/?utm_source=x",
        "www.example.org",
        "/listed/",
        None,
        "block",
    ),
    ("https://example.org/listed?page=2", "example.org", "/listed", None, "allow"),
    ("http://É.internet/", "É.internet", "/", None, "allow"),
    (
        "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
        "a." * 20_000 + "net",
        "/" + "b/" * 20_000,
        "net/",
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


def make_urls(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_rules(spark, *rows):
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def plain_canonical(url):
    parts = urlsplit(url)
    non_tracking_params = [
        param
        for param in parts.query.split("&")
        if param and not param.startswith(("utm_", "ref="))
    ]
    return (
        parts.hostname.removeprefix("www."),
        parts.path.rstrip("/"),
        *sorted(non_tracking_params),
    )


def reference_verdict(url, blocklist):
    host = urlsplit(url).netloc.lower()
    path = urlsplit(url).path
    is_blocklisted = plain_canonical(url) in blocklist
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    if not matching_rules:
        return host, path, None, "block" if is_blocklisted else "allow", is_blocklisted
    rule_host, rule_path, verdict = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1])
    )
    return host, path, rule_host + rule_path, verdict, is_blocklisted


def test_query_matches_reference_even_with_saturated_bloom_filter(
    spark, large_corpus_dir, tmp_path
):
    pages_df = read_table(spark, large_corpus_dir, "pages").select("page_id", "url")
    rows = rows_of(pages_df)
    blocked_urls = [f"{url}#reported" for _, url in rows[::7]] + [
        f"http://gone.test/{i}" for i in range(2000)
    ]
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    make_urls(spark, *blocked_urls).write.parquet(
        str(tmp_path / "blocked_urls.parquet")
    )

    blocklist = set(map(plain_canonical, blocked_urls))
    expected = [(page_id, *reference_verdict(url, blocklist)) for page_id, url in rows]
    assert {row[3:] for row in expected} > {
        (None, "block", True),
        (None, "allow", False),
    }
    assert rows_of(url_verdicts(spark, str(tmp_path))) == expected
    assert (
        rows_of(
            classify_urls(
                pages_df,
                create_site_rules(spark),
                make_urls(spark, *blocked_urls),
                max_filter_bytes=64,
            )
        )
        == expected
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_rules_take_precedence_over_blocklist(spark, session):
    pages_df = with_conflicting_columns(
        make_pages(spark, enumerate(case[0] for case in VERDICT_CASES)),
        "host path rule verdict canonical",
    )
    blocklist_df = make_urls(
        spark,
        "http://example.org/listed",
        "http://example.org/listed",
        "http://example.org/fr/listed",
        None,
    )
    with settings(spark, session):
        actual = rows_of(
            classify_urls(pages_df, create_site_rules(spark), blocklist_df).drop(
                "listed"
            )
        )
    assert actual == [
        (page_id, *case[1:]) for page_id, case in enumerate(VERDICT_CASES)
    ]


def test_handles_ties_null_rules_and_duplicate_pages(spark):
    rules_df = make_rules(
        spark,
        ("A.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("b.test", "", "allow"),
        ("b.test", "", "block"),
        (None, "/", "block"),
        ("c.test", None, "block"),
        ("c.test", "/", None),
    )
    pages_df = make_pages(
        spark,
        [
            (1, "x://a.test/xyz"),
            (1, "x://a.test/xyz"),
            (None, "x://b.test"),
            (2, "x://c.test/"),
        ],
    )
    assert rows_of(
        classify_urls(pages_df, rules_df, make_urls(spark)),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (None, "b.test", "block"),
        (1, "a.test/", "allow"),
        (1, "a.test/", "allow"),
        (2, None, "allow"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(
            make_pages(spark, []),
            create_site_rules(spark),
            make_urls(spark, "x://a.test"),
        ).count()
        == 0
    )
    assert rows_of(
        classify_urls(
            make_pages(spark, [(1, "x://a.test")]), make_rules(spark), make_urls(spark)
        ),
        "verdict",
    ) == [("allow",)]


def test_converts_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443/A/?b=2&ref=x&a=1&utm_medium=y#top": "example.org/A?a=1&b=2",
        "http://example.org:8080/?reference=1": "example.org:8080?reference=1",
        "http://example.org/#a?b": "example.org",
        "file:///etc": None,
    }
    assert (
        dict(make_urls(spark, *expected).select("url", canonical_url("url")).collect())
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    candidates_df = BlockedBloomFilter.build(
        keys_df.filter("id < 10000"), "key"
    ).possible_hits(keys_df, "key")
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert 0 < candidates_df.filter("id >= 10000").count() < 900


def test_hash_join_removes_false_positives_from_saturated_bloom_filter(spark):
    keys_df = spark.range(5000).selectExpr("string(id) AS key")
    lookup_df = spark.range(0, 5000, 5).selectExpr("string(id) AS key")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = bloom_join(keys_df, lookup_df, "key", max_filter_bytes=64)
        assert "ShuffledHashJoin" in get_query_plan(joined_df)
        assert rows_of(joined_df) == rows_of(lookup_df)
