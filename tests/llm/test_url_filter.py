"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flightmart.llm.queries import URL_RULES
from flightmart.llm.url_filter import (
    Rule,
    fails_content_check,
    classify_urls,
    beta_lower_bound,
)
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.samples import COLLIDING_COLUMN_NAMES, assert_other_columns_preserved
from tests.plans import get_final_plan

ADDED_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "domain",
    "labelled_pages",
    "bad_rate",
    "bad_rate_bound",
)

# Maps each URL to its expected (host, path, rule, verdict, registered domain).
EDGE_CASE_URLS = {
    None: ("", "", None, "allow", ""),
    "": ("", "", None, "allow", ""),
    "a.net/en/": ("", "", None, "allow", ""),
    "://": ("", "", None, "allow", ""),
    "http://a.net": ("a.net", "", None, "allow", "a.net"),
    "http://net/": ("net", "/", "net/", "block", "net"),
    "http://planet/": ("planet", "/", None, "allow", "planet"),
    "HTTP://WWW.Example.NET/en/A?b#c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
        "example.net",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", "example.net"),
    "http://myexample.net/en/": (
        "myexample.net",
        "/en/",
        "net/",
        "block",
        "myexample.net",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow", "example.com"),
    "http://example.com?/de/": ("example.com", "", None, "allow", "example.com"),
    "x\n://É.org/fr/\nhttp://b.net/": (
        "É.org",
        "/fr/\nhttp://b.net/",
        "org/fr/",
        "allow",
        "É.org",
    ),
    "http://me@shop.a.co.uk.:80/": (
        "me@shop.a.co.uk.:80",
        "/",
        None,
        "allow",
        "a.co.uk",
    ),
    "http://192.0.2.1:8080/": ("192.0.2.1:8080", "/", None, "allow", "192.0.2.1"),
    f"http://{'a.' * 50_000}net/": (
        "a." * 50_000 + "net",
        "/",
        "net/",
        "block",
        "a.net",
    ),
}


def make_pages(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def make_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build page outcomes from per-host (bad, total) page counts, adding one unlabelled row per host."""
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return create_local_df(
        spark,
        rows + [(f"http://{host}/", None) for host in counts],
        "url string, bad boolean",
    )


def get_reputations_by_host(
    spark, counts: dict[str, tuple[int, int]], rules=()
) -> dict:
    classified_df = classify_urls(
        make_pages(spark, (f"http://{host}/" for host in counts)),
        make_outcomes(spark, counts),
        rules,
    )
    return {row.host: row for row in classified_df.collect()}


@pytest.mark.parametrize("urls", [[*EDGE_CASE_URLS] * 2, []], ids=["odd", "empty"])
def test_parses_urls_and_applies_longest_matching_rule(spark, urls):
    pages_df = make_pages(spark, urls).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )
    classified_df = classify_urls(pages_df, make_outcomes(spark, {}), URL_RULES)
    assert_rows_equal(
        classified_df.select("url", *ADDED_COLUMNS[:5]),
        [(url, *EDGE_CASE_URLS[url]) for url in urls],
    )
    assert_other_columns_preserved(classified_df, pages_df, ADDED_COLUMNS)
    assert "Python" not in get_final_plan(classified_df)


def test_hosts_with_few_labels_shrink_towards_domain_and_suffix_priors(spark):
    rng = np.random.default_rng(0)
    counts = {
        f"h{host}.site{site}.com": (int(rng.binomial(20, 0.1)), 20)
        for site in range(80)
        for host in range(4)
    }
    counts |= {
        f"h{host}.site{site}.test": (19, 20) for site in range(12) for host in range(2)
    }
    counts |= {f"h{host}.spam.com": (18, 20) for host in range(20)}
    cases = {
        "new.spam.com": ((0, 0), "block"),
        "lucky.spam.com": ((0, 1), "block"),
        "proven.spam.com": ((10, 60), "allow"),
        "unlucky.site0.com": ((1, 1), "allow"),
        "new.unseen.com": ((0, 0), "allow"),
        "excused.spam.com": ((20, 20), "allow"),
    }
    counts |= {host: page_counts for host, (page_counts, _) in cases.items()} | {
        "new.unseen.test": (0, 0)
    }
    reputations = get_reputations_by_host(
        spark,
        counts,
        [Rule("allow", "excused.spam.com"), Rule("block", "excused.spam.com")],
    )
    assert {host: reputations[host].verdict for host in cases} == {
        host: verdict for host, (_, verdict) in cases.items()
    }
    assert (
        reputations["new.unseen.test"].bad_rate
        > 0.7
        > 0.4
        > reputations["new.unseen.com"].bad_rate
    )
    assert all(
        0 <= row.bad_rate_bound < row.bad_rate < 1 for row in reputations.values()
    )
    assert all(
        reputations[host].labelled_pages == n_pages
        for host, (_, n_pages) in counts.items()
    )


def test_shrinkage_reduces_error_and_bounds_are_calibrated_on_simulated_data(spark):
    rng, true_rates, counts = random.Random(0), {}, {}
    for suffix, suffix_rate in (("com", 0.1), ("org", 0.3), ("co.uk", 0.6)):
        for site in range(30):
            site_rate = min(
                max(rng.betavariate(6 * suffix_rate, 6 * (1 - suffix_rate)), 0.02), 0.98
            )
            for host in (f"h{i}.site{site}.{suffix}" for i in range(8)):
                true_rates[host], n_pages = rng.betavariate(
                    20 * site_rate, 20 * (1 - site_rate)
                ), rng.choice([1, 2, 5, 30])
                counts[host] = (
                    sum(rng.random() < true_rates[host] for _ in range(n_pages)),
                    n_pages,
                )
    reputations = get_reputations_by_host(spark, counts)
    raw_mse = fmean(
        (n_bad / n_pages - true_rates[host]) ** 2
        for host, (n_bad, n_pages) in counts.items()
    )
    assert (
        fmean(
            (row.bad_rate - true_rates[host]) ** 2 for host, row in reputations.items()
        )
        < raw_mse / 4
    )
    assert (
        0.9
        < fmean(
            row.bad_rate_bound < true_rates[host] for host, row in reputations.items()
        )
        < 0.99
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (2.0, 8.0),
        (8.0, 2.0),
        (5.0, 5.0),
        (30.0, 3.0),
        (400.0, 600.0),
        (1.0, 40.0),
        (0.5, 9.0),
        (9.0, 0.5),
    ]
    bounds_df = create_local_df(spark, shape_params, "a double, b double").select(
        "*", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for alpha, beta, bound in bounds_df.collect():
        assert np.mean(
            np.random.default_rng(0).beta(alpha, beta, 100_000) > bound
        ) == pytest.approx(0.95, abs=0.02)


def test_content_check_uses_only_visible_text(spark):
    cases = {
        "<p>Best CASINO bonus</p>": True,
        "<p>buy$$$ now!!! | cheap</p>": True,
        "<p class='casino'>The casinos of Monaco, and spills.</p><script>poker('</p>', $$$$$$)</script>": False,
        "<p>Plain</p><script>" + "$ <script> " * 20_000: False,
        "<" * 100_000: False,
        "": False,
        None: None,
    }
    pages_df = create_local_df(spark, [(html,) for html in cases], "html string")
    assert_rows_equal(pages_df.select("html", fails_content_check()), cases.items())
