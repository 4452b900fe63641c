"""Test URL rules against equivalent regular expressions and SQL. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from geneweft.llm import queries
from geneweft.llm.glob_automaton import GlobAutomaton, escape
from geneweft.llm.url_filter import (
    drop_blocked,
    classify_urls,
    parse_rules,
    build_site_rules,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.made_up import with_conflicting_columns

# Maps each glob token to its regex equivalent.
GLOB_TOKEN_REGEXES = {
    **{char: char for char in "ab/é😀"},
    **{
        "?": "[^/?]",
        "[a-é]": "[a-é]",
        "[!a/]": "[^a/]",
        r"\?": r"\?",
        r"[\]*-]": r"[\]*-]",
    },
}
WILDCARD_REGEXES = {"": "", "*": "[^/?]*", "**": ".*"}


def pages(spark, urls):
    df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)
    return with_conflicting_columns(df).selectExpr(
        "*", "1 host", "2 path", "3 verdict", "4 `a.b`"
    )


@pytest.mark.parametrize("n_globs", [0, 1, 12, 400])
@pytest.mark.parametrize("n_texts", [1, 3000])
def test_automaton_first_match_agrees_with_regex(n_globs, n_texts):
    rng = random.Random(n_globs)
    globs = []
    patterns = []
    for _ in range(n_globs):
        tokens = [rng.choice(list(WILDCARD_REGEXES))]
        for token in rng.choices(list(GLOB_TOKEN_REGEXES), k=rng.randint(3, 9)):
            tokens += [token, rng.choice(["", *WILDCARD_REGEXES])]
        globs.append("".join(tokens))
        patterns.append(
            re.compile(
                "".join(map((GLOB_TOKEN_REGEXES | WILDCARD_REGEXES).get, tokens)),
                re.DOTALL,
            )
        )
    texts = [
        "".join(rng.choices("aab/é😀?]\n", k=rng.randint(0, 14)))
        for _ in range(n_texts)
    ]
    expected = [
        next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts
    ]
    assert (
        GlobAutomaton.compile(globs).first_match(pa.array(texts)).tolist() == expected
    )
    assert n_globs < 400 or n_texts == 1 or len(set(expected)) > 30


def test_matches_long_globs_and_adversarial_input_without_backtracking():
    literal = "a[b]*?\\" * 30
    automaton = GlobAutomaton.compile([escape(literal), "**a" * 40 + "b", ""])
    texts = [literal, literal[:-1], "a" * 300_000, "a" * 300_000 + "b", ""] + [
        literal
    ] * 20
    assert (
        automaton.first_match(pa.array(texts)).tolist() == [0, -1, -1, 1, 2] + [0] * 20
    )


@pytest.mark.parametrize(
    "line", ["block a[bc", "block ends\\", "deny *.com/**", "block"]
)
def test_rejects_invalid_rules(spark, line):
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), parse_rules(line))


def test_query_matches_reference_sql_on_edge_case_urls(spark, tiny_release, tmp_path):
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.www.example.com",
        "badexample.com",
        "",
    ]
    hosts += [
        "example.com:80",
        "me@example.com",
        "É.net",
        "net.org",
        "free-bets.org",
        ".net",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/a.zip",
        "/a.zip?x",
        "/fr/\n",
        "/x.com/en/",
    ]
    suffixes += [
        "?u=.com/en/",
        "#.com/",
        "/login?next=http://a.net/es/",
        "/en/" + "x" * 100_000,
    ]
    urls = [
        f"{scheme}{host}{suffix}"
        for scheme in ("http://", "://", "")
        for host in hosts
        for suffix in suffixes
    ]
    pages_df = pages(spark, [*urls, None, ""]).selectExpr(
        "nullif(page_id % 300, 7) page_id", "url"
    )
    pages_df.union(pages_df).selectExpr("*", "'' AS html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir in (str(tmp_path), tiny_release):
        expected = run_sql(queries.URL_VERDICTS_SQL, data_dir)
        assert_same_rows(queries.url_verdicts(spark, data_dir), expected)


def test_equal_length_rules_break_ties_by_host_length_then_block(spark):
    sites = [
        ("allow", "b.org", "/x/y"),
        ("allow", "A.b.org", "/x"),
        ("block", "a.b.org", "/x"),
    ]
    rules = build_site_rules([*sites, ("allow", "c.org", "")])
    urls = [
        "http://a.b.org/x/y",
        "http://b.org/x/y",
        "http://c.org",
        "http://c.org.uk/",
        None,
    ]
    assert collect_sorted_rows(
        classify_urls(pages(spark, urls), rules, default="block")
    ) == [
        (0, "a.b.org", "/x/y", "a.b.org/x", "block"),
        (1, "b.org", "/x/y", "b.org/x/y", "allow"),
        (2, "c.org", "", "c.org", "allow"),
        (3, "c.org.uk", "/", None, "block"),
        (4, "", "", None, "block"),
    ]


def test_normalization_blocks_equivalent_urls(spark):
    rules = parse_rules("# ads\n\nallow *.b.org/ads/ok\n  block *.b.org/ads/**\n")
    blocked_urls = [
        "http://me:pw@B.org.:8080/ads/",
        "http://%62.org/%61ds/1",
        "http://b.org//./ads/.",
    ]
    blocked_urls += ["http://b.org/x/y/../../ads/1", "http://b.org/../ads/x/.."]
    allowed_urls = [
        "http://b.org/ads/ok",
        "http://b.org/ads/..",
        "http://b.org/ads%2Fa+b%zz%",
    ]
    allowed_urls += ["b.org/ads/"]
    pages_df = pages(spark, blocked_urls + allowed_urls)
    allowed_df = drop_blocked(pages_df, rules, normalize=True)
    assert_same_rows(allowed_df, pages_df.filter(f"page_id >= {len(blocked_urls)}"))
    paths = [
        row[2]
        for row in collect_sorted_rows(classify_urls(pages_df, rules, normalize=True))
    ]
    assert paths[-4:] == ["/ads/ok", "/", "/ads%2Fa+b%zz%", ""]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), []).count() == 0
