"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import re

import pytest

from daymark.llm.url_filter import RULES_SCHEMA, classify_urls
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import get_physical_plan, with_clashing_columns


def run_url_filter(spark, pages: list[tuple], rules: list[tuple], **options):
    pages = with_clashing_columns(
        create_small_dataframe(spark, pages, "page_id long, url string")
    )
    return classify_urls(
        pages,
        with_clashing_columns(create_small_dataframe(spark, rules, RULES_SCHEMA)),
        **options,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("test", "/", "allow"),
        ("A.test", "/en/", "block"),
        ("www.a.test", "/en/", "allow"),
    ]
    long_url_parts = "x." * 5000 + "a.test", "/en" + "/y" * 5000
    cases = {
        None: ("", "", None, "review"),
        "": ("", "", None, "review"),
        "a.test/en/": ("", "", None, "review"),
        "http://a.test": ("a.test", "", None, "review"),
        "http://a.test?/en/": ("a.test", "", None, "review"),
        "http://a.test:80/en/": ("a.test:80", "/en/", None, "review"),
        "http://a.test/en": ("a.test", "/en", "test/", "allow"),
        "http://a.test/EN/": ("a.test", "/EN/", "test/", "allow"),
        "http://nota.test/en/": ("nota.test", "/en/", "test/", "allow"),
        "://Ä.A.TEST/en/\n#/?": ("Ä.a.test", "/en/\n", "a.test/en/", "block"),
        "x://www.a.test/en/?u=y://b": ("www.a.test", "/en/", "www.a.test/en/", "allow"),
        "http://" + "".join(long_url_parts): (*long_url_parts, "a.test/en/", "block"),
    }
    verdicts_df = run_url_filter(
        spark, list(enumerate(cases)), rules, default_verdict="review"
    )
    assert [row[1:] for row in values(verdicts_df)] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


@pytest.mark.parametrize(
    "options", [{}, {"prefix_bits": 2}, {"broadcast_bytes": 0, "salts": 3}]
)
def test_verdicts_match_brute_force_despite_prefix_collisions(spark, options):
    rng = random.Random(1)

    def make_url_parts(max_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=9)))[: rng.randint(0, 2 * max_labels)],
        )

    rules = [(*make_url_parts(3), rng.choice(["allow", "block"])) for _ in range(80)]
    url_parts = [make_url_parts(4) for _ in range(500)]

    def reference_classify(host: str, path: str) -> tuple:
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(None, "allow"))[-2:]

    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert values(run_url_filter(spark, pages, rules, **options)) == [
        (page_id, *parts, *reference_classify(*parts))
        for page_id, parts in enumerate(url_parts)
    ]


def test_handles_edge_case_rows_and_rules(spark):
    rules = [
        *[("a.test", "/", "allow"), ("a.test", "/", "block"), ("b.test", None, "block")]
        * 2,
        *[
            (None, "/", "block"),
            ("", "", "block"),
            ("c.test", "/", None),
            ("c.tes", "t/", "block"),
        ],
    ]
    pages = [
        (1, "x://a.test/"),
        (1, "x://a.test/"),
        (None, "x://b.test"),
        (1, "x://c.test/"),
    ]
    assert values(
        run_url_filter(spark, pages, rules), "page_id", "rule", "verdict"
    ) == [
        (None, "b.test", "block"),
        (1, None, "allow"),
        (1, "a.test/", "block"),
    ]
    assert values(run_url_filter(spark, pages, []), "verdict") == [("allow",)] * 3
    assert run_url_filter(spark, [], rules).collect() == []
