"""Tests for URL filtering rules. All URLs are synthetic."""

import re
from random import Random

import pytest

from aislewise.llm import queries
from aislewise.llm.urls import apply_url_rules
from aislewise.operators.skew import HotKeys
from tests.compare import assert_rows
from tests.llm.corpora import write_tables, run_duckdb_query, with_conflicting_columns
from tests.made_up import create_df

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_query_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(queries.URL_VERDICTS_SQL, medium_dir, "pages")
    assert len({row[3] for row in expected}) == 5
    assert_rows(queries.url_verdicts(spark, medium_dir), expected)


def test_edge_case_urls_match_hand_computed_verdicts(strained, tmp_path):
    cases = [
        (
            "HTTP://A.Example.NET/en/X?q=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://net/#a://b", "net", "/", "net/", "block"),
        (
            "a://É..org/fr/\n" + "x/" * 9000,
            "É..org",
            "/fr/\n" + "x/" * 9000,
            "org/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), *[(None, cases[1])] * 30]
    pages = create_df(
        strained, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES_SCHEMA
    )
    data_dir = write_tables(tmp_path, pages=with_conflicting_columns(pages))
    expected = [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    assert_rows(queries.url_verdicts(strained, data_dir), expected)


def test_prefix_collisions_are_discarded_and_ties_resolve_to_block(spark):
    rules = [("block", f"h{n}.test", None) for n in range(0, 2000, 2)]
    rules += [
        ("allow", "H0.test", "/ok"),
        ("allow", "h1.test", "/ok"),
        ("block", "test", "/okay!"),
    ]
    urls = (f"http://www.h{n}.test/okay{'!' * (n == 1)}" for n in range(300))
    pages = create_df(spark, enumerate(urls), PAGES_SCHEMA)
    verdicts = apply_url_rules(
        pages, create_df(spark, rules * 2, RULES_SCHEMA), prefix_bytes=1
    )
    expected = [(0, "h0.test/ok", "allow"), (1, "test/okay!", "block")]
    expected += [
        (n, None, "allow") if n % 2 else (n, f"h{n}.test", "block")
        for n in range(2, 300)
    ]
    assert_rows(verdicts.drop("host", "path"), expected)


def test_hot_join_key_shared_by_all_urls_is_salted(strained, monkeypatch):
    original_salt, max_group_size = HotKeys.salt, {}

    def spy_salt(hot_keys, rows, lookup, key, name):
        salted_df, replicated_df = original_salt(hot_keys, rows, lookup, key, name)
        max_group_size[key[0]] = (
            salted_df.groupBy(*key, name).count().groupBy().max("count").first()
        )
        return salted_df, replicated_df

    monkeypatch.setattr(HotKeys, "salt", spy_salt)
    pages = create_df(
        strained, [(n, f"http://h{n}.test/") for n in range(300)], PAGES_SCHEMA
    )
    rules = create_df(
        strained, [("block", "test", "/"), ("allow", "h7.test", "/")], RULES_SCHEMA
    )
    verdicts = apply_url_rules(pages, rules).select("page_id", "verdict")
    assert_rows(verdicts, [(n, "allow" if n == 7 else "block") for n in range(300)])
    assert max_group_size["prefix"][0] < 30


def test_empty_rules_use_default_and_invalid_rule_raises(spark):
    pages = create_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    verdicts = apply_url_rules(
        pages, create_df(spark, [], RULES_SCHEMA), default="block"
    )
    assert_rows(verdicts, [(1, "a.test", "/", None, "block")])
    with pytest.raises(Exception, match="needs a host and allow or block"):
        apply_url_rules(pages, create_df(spark, [(None, "a.test", "/")], RULES_SCHEMA))


def test_random_urls_match_brute_force(spark):
    rng = Random(1)

    def random_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    patterns = {
        (random_string(["a.", "b.", "ab."], 2) + "b", random_string([*"/xé"], 3))
        for _ in range(60)
    }
    rules = [(rng.choice(["allow", "block"]), *pattern) for pattern in sorted(patterns)]
    urls = [None, "", "b/x", "://b/" + "x" * 100_000]
    urls += [
        f"s://{random_string(['a.', 'B.', 'a', '.'], 3)}b{random_string(['/', '/', 'x', 'é', '?', '#'], 5)}"
        for _ in range(2_000)
    ]
    pages = [(i % 500 or None, url) for i, url in enumerate(urls)]
    expected = []
    for page_id, url in pages:
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (url_match[1].lower(), url_match[2]) if url_match else ("", "")
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    assert_rows(
        apply_url_rules(
            create_df(spark, pages, PAGES_SCHEMA), create_df(spark, rules, RULES_SCHEMA)
        ),
        expected,
    )
