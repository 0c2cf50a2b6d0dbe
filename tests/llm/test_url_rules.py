"""URL rule mining and filtering tests. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    table,
    collect_and_check_passthrough,
    with_conflicting_columns,
    words,
)
from tracklake.llm.jobs import LISTED_URL_RULES
from tracklake.llm.url_rules import filter_urls, mine_url_rules


def make_labelled_urls(spark, rows):
    return table(spark, rows, url=pa.string(), verdict=pa.string())


def pages(spark, urls):
    return table(spark, [(url,) for url in urls], url=pa.string())


# A URL is blocked only if it has both "lucky" and "spin"; neither token alone predicts the label.
EXAMPLES = [
    (f"https://{host}.test/{path}/{100 * repeat + n}", verdict)
    for n, (host, path) in enumerate(product(("lucky", "plain"), ("spin", "news")))
    for repeat in range(10)
    for verdict in ["block" if (host, path) == ("lucky", "spin") else "allow"]
]


@pytest.fixture(scope="module")
def rules(spark):
    noise = [
        (None, "block"),
        ("https://lucky.test/", None),
        ("x", "maybe"),
        *EXAMPLES[:5],
    ]
    return mine_url_rules(make_labelled_urls(spark, EXAMPLES + noise))


def test_mined_rules_match_minimal_brute_force_rules(rules):
    def tokenize(url):
        host, _, path, number = re.findall(r"\w+", url)[1:]
        return {f"host:{host}", "host:test", f"path:{path}", f"path:{number}"}

    baskets = [(tokenize(url), verdict) for url, verdict in EXAMPLES]
    candidates = {}
    for (items, verdict), size in product(baskets, range(1, 5)):
        for subset in map(frozenset, combinations(items, size)):
            matches = [label == verdict for other, label in baskets if subset <= other]
            if sum(matches) >= 5 and sum(matches) >= 0.9 * len(matches):
                candidates[subset] = (
                    verdict,
                    sum(matches) / len(baskets),
                    sum(matches) / len(matches),
                )
    expected = [
        (sorted(items), *candidates[items])
        for items in candidates
        if not any(other < items for other in candidates)
    ]
    actual = rules.select("combination", "verdict", "support", "confidence").collect()
    assert_same_rows(actual, expected)
    assert len(expected) == 3


def test_listed_rules_take_precedence_over_mined_rules(spark, rules):
    expected = {
        "http://new.LUCKY.org/a/Spin?x#y": ("new.lucky.org", "/a/Spin", None, "block"),
        "http://lucky.org/other": ("lucky.org", "/other", None, "allow"),
        "http://lucky.com/spin": ("lucky.com", "/spin", "com/", "allow"),
        "http://a.example.com/en/1": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/\nb://c": ("net", "/fr/\nb://c", "net/fr/", "block"),
        "http://É.com?to=/en/": ("É.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*expected, None, "http://lucky.com/spin"]
    result_df = filter_urls(
        with_conflicting_columns(pages(spark, urls)), rules, LISTED_URL_RULES
    )
    actual = [
        list(row.values())[:5] for row in collect_and_check_passthrough(result_df)
    ]
    assert_same_rows(actual, [(url, *expected[url]) for url in urls])
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_long_common_prefix_avoids_combinatorial_explosion(spark):
    base_url = "https://bad.test/" + "/".join(words(60, "path"))
    rows = [(f"{base_url}/{n}", "block") for n in range(20)] + EXAMPLES[10:]
    rules_df = mine_url_rules(make_labelled_urls(spark, rows), basket_size=6)
    verdicts = records(
        filter_urls(pages(spark, [f"{base_url}/{'z' * 50_000}"]), rules_df)
    )
    assert [row["verdict"] for row in verdicts] == ["block"]


def brute_force_rules(rows):
    """Mine rules by counting all token subsets. Assumes at most 1,000 URLs and no query strings."""

    def iter_subsets(tokens):
        return (
            items
            for size in range(len(tokens))
            for items in combinations(tokens, size + 1)
        )

    counts = {"allow": Counter(), "block": Counter()}
    for url, verdict in rows:
        host, *path = url.split("/")[2:]
        tokens = {f"host:{word}" for word in host.split(".")} | {
            f"path:{word}" for word in path
        }
        counts[verdict].update(iter_subsets(sorted(tokens)))
    totals = counts["allow"] + counts["block"]
    return [
        (list(items), verdict, count / len(rows), count / totals[items])
        for verdict, verdict_counts in counts.items()
        for items, count in verdict_counts.items()
        if count >= 5 and count / totals[items] >= 0.9
        if all(
            s == items or verdict_counts[s] / totals[s] < count / totals[items]
            for s in iter_subsets(items)
        )
    ]


def collect_rules(rules_df):
    return rules_df.select("combination", "verdict", "support", "confidence").collect()


def test_long_urls_retain_rules_with_least_informative_tokens(spark):
    # The site is blocked except for its help pages; on other sites "help" is not predictive.
    base_url = "https://hot/" + "/".join("abcdefghijk")
    rows = [(f"{base_url}/{n}", "block") for n in range(95)]
    rows += [(f"{base_url}/help/{n}", "allow") for n in range(100, 105)]
    rows += [(f"https://good/help/{n}", "allow") for n in range(200, 255)]
    rows += [(f"https://bad/help/{n}", "block") for n in range(300, 325)]
    rows += [(f"https://good/{n}", "allow") for n in range(400, 520)]
    rules_df = mine_url_rules(make_labelled_urls(spark, rows))
    assert_same_rows(collect_rules(rules_df), brute_force_rules(rows))
    result_df = filter_urls(
        pages(spark, [f"{base_url}/help/999", f"{base_url}/999"]), rules_df
    )
    assert dict(result_df["url", "verdict"].collect()) == {
        f"{base_url}/help/999": "allow",
        f"{base_url}/999": "block",
    }


@pytest.mark.parametrize("basket_size", [0, 5, 12])
def test_mined_rules_are_independent_of_basket_size(spark, basket_size):
    rng, rows = random.Random(1), []
    for n in range(200):
        path = [word for word in "abcdefg" if rng.random() < 0.6]
        is_blocked = ({*"abc"} <= {*path}) != (rng.random() < 0.08)
        rows.append(
            (
                "/".join(["https://site", *path, str(n)]),
                "block" if is_blocked else "allow",
            )
        )
    rules_df = mine_url_rules(make_labelled_urls(spark, rows), basket_size=basket_size)
    assert_same_rows(collect_rules(rules_df), brute_force_rules(rows))


def test_nested_paths_with_mixed_verdicts_avoid_combinatorial_explosion(spark):
    # Each path segment occurs in a different set of URLs, and only the deepest is always blocked.
    segments = words(40, "path")
    rows = [
        ("/".join(["https://site", *segments[:depth], str(10 * depth + n)]), verdict)
        for depth, n in product(range(1, 41), range(6))
        for verdict in ["block" if depth == 40 or n % 2 else "allow"]
    ]
    rules_df = mine_url_rules(make_labelled_urls(spark, rows))
    assert_same_rows(
        collect_rules(rules_df), [([f"path:{segments[-1]}"], "block", 6 / 240, 1.0)]
    )


def test_empty_tables(spark):
    rules_df = mine_url_rules(make_labelled_urls(spark, []))
    assert rules_df.count() == filter_urls(pages(spark, []), rules_df).count() == 0
    assert (
        filter_urls(pages(spark, ["http://a.b/"]), rules_df).first().verdict == "allow"
    )
