"""Test the glob automaton against regular expressions, and URL rules against reference SQL."""

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm.globs import GlobAutomaton
from nightfare.llm.queries import CRAWL_RULES, URL_VERDICTS_SQL, url_verdicts
from nightfare.llm.url_filter import UrlRule, apply_url_rules
from tests.llm.corpora import CLASHING_COLUMNS, with_clashing_columns
from tests.support import assert_same_rows, make_df, rows

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
GLOBS = st.lists(st.sampled_from([*"ab/é?*", "**", "\\*"]), max_size=7).map("".join)


def matches_glob(glob, text):
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return re.fullmatch(
        "".join(GLOB_TO_REGEX.get(t, re.escape(t[-1])) for t in tokens), text
    )


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 140),
    st.lists(GLOBS, max_size=20),
    st.lists(st.text("ab/é*", max_size=8)),
)
def test_finds_first_matching_glob_across_machine_word_boundaries(
    padding, globs, texts
):
    globs = ["z" * padding, *globs]
    texts = [*texts, globs[0]]
    expected = [
        next((n for n, g in enumerate(globs) if matches_glob(g, s)), -1) for s in texts
    ]
    assert (
        GlobAutomaton(globs).first_matches([s.encode() for s in texts]).tolist()
        == expected
    )


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
        expected = connection.execute(URL_VERDICTS_SQL).fetchall()
    assert_same_rows(rows(url_verdicts(spark, sample)), expected)


def test_query_matches_reference_sql_for_ports_userinfo_and_trailing_dots(
    spark, tmp_path
):
    # Synthetic URLs covering the variants that could bypass a rule.
    urls = [
        f"https://{userinfo}{host}{host_suffix}{path}"
        for userinfo in ("", "guest@", "example.org@")
        for host in ("Example.org", "www.example.com", "example.net")
        for host_suffix in ("", ".", ":80", ".:", "..")
        for path in ("", "/es/x", "/de/x?a")
    ]
    pages_df = make_df(
        spark, "page_id long, url string", list(enumerate([*urls, None]))
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.execute(URL_VERDICTS_SQL).fetchall()
    assert (None, "block") in {row[3:] for row in expected}
    assert_same_rows(rows(url_verdicts(spark, str(tmp_path))), expected)


def test_edge_case_urls_get_expected_verdicts(spark):
    long_path = "/de/" + "x" * 500_000
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://A.Example.ORG/es/x?a://b#c": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.net/a.com/de/\n": ("É.net", "/a.com/de/\n", None, "allow"),
        f"://com{long_path}": ("com", long_path, "com/de/", "block"),
    }
    df = with_clashing_columns(pages(spark, [*cases] * 2)).selectExpr("*", "1 AS host")
    actual = rows(
        apply_url_rules(df, CRAWL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
        *CLASHING_COLUMNS,
    )
    assert_same_rows(
        actual, [(*expected, *CLASHING_COLUMNS) for expected in cases.values()] * 2
    )


def test_wildcards_ties_and_default_verdict_with_many_rules(spark):
    rules = [UrlRule("allow", f"site{i}.test") for i in range(500)]
    rules += [
        UrlRule(verdict, "*CASINO*.test", "/??/*.php") for verdict in ("allow", "block")
    ]
    cases = {
        "http://site499.test": ("site499.test", "allow"),
        "http://site499.testing/": (None, "block"),
        "http://a.best-casino.test/en/x.php": ("*CASINO*.test/??/*.php", "block"),
        "http://a.best-casino.test/en/x/y.php": (None, "block"),
    }
    verdicts_df = apply_url_rules(pages(spark, cases), rules, default="block")
    assert {
        url: tuple(rest) for url, *rest in rows(verdicts_df, "url", "rule", "verdict")
    } == cases


def test_handles_empty_pages_and_empty_rules(spark):
    assert rows(apply_url_rules(pages(spark, []), CRAWL_RULES)) == []
    assert rows(apply_url_rules(pages(spark, ["a://b/"]), []), "rule", "verdict") == [
        (None, "allow")
    ]


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="needs a verdict"):
        UrlRule("block", "example.org", "es")


def test_port_userinfo_or_trailing_dot_does_not_bypass_block_rule(spark):
    hosts = [
        "a.test",
        "a.test:80",
        "a.test.",
        "me:x@A.test.:8080",
        "a.test@b.test",
        "b.test:80",
    ]
    pages_df = make_df(
        spark, "url string", [(f"http://{host}/es/x",) for host in hosts]
    )
    verdicts_df = apply_url_rules(pages_df, [UrlRule("block", "a.test", "/es/")])
    expected = [("a.test/es/", "block")] + [(None, "block")] * 3 + [(None, "allow")] * 2
    assert rows(verdicts_df, "rule", "verdict") == expected
