from urllib.parse import urljoin

import duckdb
from pyspark.sql.functions import col, lit

from tillwise.llm import queries
from tillwise.llm.url_filter import apply_url_rules
from tillwise.llm.urls import resolve_url
from tillwise.session import create_local_frame

PAGES_SCHEMA = "page_id long, url string, html string"


def make_rules(spark, *extra_rules):
    return create_local_frame(
        spark,
        [*queries.URL_RULES, *extra_rules],
        "action string, host string, path string",
    )


def make_canonical_html(url: str) -> str:
    return f'<head><LINK href="{url}" REL=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/": ("example.org", "/en/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/?u=http://a.org/": ("com", "/de/", "com/de/", "block"),
        "http://a.com/fr/\n": ("a.com", "/fr/\n", "com/fr/", "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "allow"),
        "http://Ä.org?/": ("Ä.org", "", None, "allow"),
        "http://user@a.com.:80/de/": ("user@a.com.:80", "/de/", None, "block"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_local_frame(
        spark,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
        PAGES_SCHEMA,
    )
    rules_df = make_rules(
        spark,
        ("block", "tie.net", "/"),
        ("allow", "TIE.net", "/"),
        ("block", None, "/"),
        (None, "net", "/"),
    )
    assert [
        row[1:5] for row in sorted(apply_url_rules(pages_df, rules_df).collect())
    ] == list(expected.values())


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark):
    blocked_url = "http://a.com/de/1?a=1&b=2"
    cases = [
        (
            "http://m1.net/",
            make_canonical_html(blocked_url.replace("&", "&amp;")),
            "block",
        ),
        (
            "https://m2.net/x",
            "<meta http-equiv='Refresh' content='0; URL=//m1.net'>",
            "block",
        ),
        (
            "http://m2.net/a/b#top",
            "<p>" * 200_000 + make_canonical_html("../x"),
            "block",
        ),
        ("http://short.net/1", "", "block"),
        ("http://b.com/de/2", make_canonical_html("http://m3.net/"), "block"),
        ("http://m3.net/", make_canonical_html("http://c.org/page"), "allow"),
        (
            "http://m4.net/",
            f"<!-- {make_canonical_html(blocked_url)} --><script>'{make_canonical_html(blocked_url)}'</script>",
            "allow",
        ),
        (
            "http://m5.net/",
            f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">',
            "allow",
        ),
        ("http://m6.net/", make_canonical_html("http://m7.net/"), "allow"),
        ("http://m7.net/", make_canonical_html("http://m6.net/"), "allow"),
        (None, make_canonical_html(blocked_url), "allow"),
    ]
    pages_df = create_local_frame(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    redirects = [
        ("http://short.net/1", "/2"),
        ("http://short.net/2", blocked_url),
        (None, blocked_url),
        (blocked_url, None),
    ]
    rows = sorted(
        apply_url_rules(
            pages_df,
            make_rules(spark),
            create_local_frame(spark, redirects, "url string, location string"),
        ).collect()
    )
    assert [row.verdict for row in rows] == [verdict for *_, verdict in cases]
    assert [row.alias_rule for row in rows] == ["com/de/"] * 4 + [None, "org/"] + [
        None
    ] * 5


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.net", "http://a.net/b/c/d?q=1"]
    links = [
        "e",
        "./e/",
        "..",
        "../e?x=../y",
        "../../../e",
        "/e/../f",
        "?q=2",
        "//b.net/e",
        "http://b.net/e",
    ]
    pairs_df = create_local_frame(
        spark,
        [(base, link) for base in bases for link in links],
        "base string, link string",
    )
    for base, link, resolved in pairs_df.withColumn(
        "resolved", resolve_url(col("base"), col("link"))
    ).collect():
        assert f"http{resolved}" == urljoin(base, link)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_tables(spark):
    pages_df = create_local_frame(
        spark, [(None, "http://a.com/de/", "")] * 2, PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "path", "node", "rule", "verdict", "ruling")}
    )
    assert (
        apply_url_rules(pages_df, make_rules(spark))
        .select("page_id", "verdict")
        .collect()
        == [(None, "block")] * 2
    )
    assert [
        row.verdict
        for row in apply_url_rules(pages_df, make_rules(spark).limit(0)).collect()
    ] == ["allow"] * 2
    assert apply_url_rules(pages_df.limit(0), make_rules(spark)).collect() == []


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    rows = sorted(queries.url_verdicts(spark, sample_dir).collect())
    expected = sorted(connection.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert [(*row[:4], row.rule and row.verdict) for row in rows] == expected
