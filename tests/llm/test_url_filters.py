"""Test indexed URL rules against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re

from paxwatch.llm import queries
from paxwatch.llm.url_filters import RULE_SCHEMA, index_rules, apply_url_rules
from tests.builders import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import lower_ascii, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string"


def matches_pattern(pattern, match_case, url):
    if not (parts := re.search(r"(?s)://([^/?#]*)(.*)", url or "")):
        return False
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}.get(character, re.escape(character))
        for character in body
    )
    regex = (
        r"\A(?:[^/?#]*\.)?" * pattern.startswith("||")
        + regex
        + r"\Z" * pattern.endswith("|")
    )
    return re.search(
        regex,
        lower_ascii(parts[1]) + parts[2],
        re.S | re.A | (0 if match_case else re.I),
    )


def test_indexed_rules_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["ad", "ad", "Ad", "s", "web", "7", ".", ".", "/", "-", "?", "é", "(", "\\"]
    urls = [
        "http://" + "".join(rng.choices(parts, k=rng.randrange(14)))
        for _ in range(1500)
    ] + [None, "", "ad.web/"]
    bodies = [
        "".join(rng.choices([*parts, "*", "^"], k=rng.randint(3, 6)))
        for _ in range(400)
    ]
    patterns = [
        rng.choice(["", "||"]) + body + rng.choice(["", "", "|"]) for body in bodies
    ]
    rules = [
        (str(n), pattern, rng.choice(["allow", "block"]), n % 2, n % 3 == 0)
        for n, pattern in enumerate(patterns)
    ]

    def build_expected_row(page_id, url):
        matches = [
            (r[3], len(body), r[2], r[0])
            for r, body in zip(rules, bodies)
            if matches_pattern(r[1], r[4], url)
        ]
        return page_id, *max(matches, default=(0, 0, "allow", None))[2:]

    pages = with_clashing_columns(table(spark, enumerate(urls), PAGE_SCHEMA))
    invalid_rules = [
        ("x", None, "block", 9, True),
        ("y", "||", "block", 9, True),
        ("z", "ad", None, 9, True),
    ]
    result_df = apply_url_rules(
        pages, table(spark, rules + rules[:9] + invalid_rules, RULE_SCHEMA)
    )
    assert_same_rows(
        result_df.select("page_id", "verdict", "rule"),
        [build_expected_row(*page) for page in enumerate(urls)],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    pages = table(
        spark,
        enumerate(["http://www.site.example/a/"] * 3 + ["http://site.example/b"]),
        PAGE_SCHEMA,
    )
    expected_tokens = {
        "||www.site.example/": "www",
        "||site.example/b|": "b",
        "rare/a/rarer": "a",
        "any*thing": "",
    }
    rules = table(
        spark,
        [(pattern, pattern, "block", 0, True) for pattern in expected_tokens],
        RULE_SCHEMA,
    )
    assert (
        dict(collect_rows(index_rules(pages, rules).select("rank.rule", "token")))
        == expected_tokens
    )


def test_url_query_applies_longest_site_rule_before_blocklist(spark, tmp_path):
    long_path = "/fr/" + "a/" * 200_000
    cases = [
        (
            "https://WWW.Example.com/en/1?x",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/#top",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
        (
            "http://example.com?u=http://example.net/es/",
            "example.com",
            "",
            None,
            "allow",
        ),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (f"://É.net{long_path}", "É.net", long_path, "net/fr/", "block"),
        (
            "http://m.free-bets.example.org/de/",
            "m.free-bets.example.org",
            "/de/",
            None,
            "block",
        ),
        (
            "http://roads.example.org/login-tips",
            "roads.example.org",
            "/login-tips",
            None,
            "allow",
        ),
        ("example.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    table(
        spark, [(n, case[0]) for n, case in cases_with_ids], PAGE_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("pattern"), [(n, *case[1:]) for n, case in cases_with_ids]
    )
