"""URL filtering by static rules, falling back to host reputation. Uses only built-in functions.

Most hosts have too few labelled pages for a reliable estimate. A host's bad-page rate is therefore
modelled hierarchically, as a beta variable centred on the rate of its registered domain. Domains
are in turn centred on their suffix, and suffixes on the whole web. The variance at each level is
estimated from the data (empirical Bayes). A host without labels inherits its domain's reputation,
while a host with many labels is scored mainly on its own data.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from flightmart.functions.numbers import total
from flightmart.llm.steps import Materializer, salted_join, store, temporary_store

# Common multi-label public suffixes. Pass a full list to cover every registry.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

# Words typical of gambling, pharmacy, adult and loan spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "jackpot",
    "bets",
    "betting",
    "pills",
    "viagra",
    "cialis",
    "porn",
    "xxx",
    "escort",
    "payday",
)

_LEVELS = ("host", "domain", "suffix", "web")
# Prior strength, in pages: the minimum, the default when there is too little data, and the maximum.
_LEAST_STRENGTH = 1.0
_USUAL_STRENGTH = 10.0
_MOST_STRENGTH = 1000.0


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns to rows with a ``url``.

    ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. Every row with a
    non-null ``bad`` is counted, including duplicates. The longest matching rule applies, with ties
    going to the first. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``, so it is allowed when there are no outcomes.

    The reputation columns are ``domain``, ``labelled_pages``, ``bad_rate`` (the posterior mean) and
    ``bad_rate_bound``. A URL that is null or lacks ``://`` gets an empty host and path, and all
    such pages are scored as one host.
    """
    observations = pages.select(
        url_host().alias("host"), lit(1).alias("pages")
    ).unionByName(
        outcomes.select(url_host().alias("host"), col("bad").cast("int").alias("bad")),
        allowMissingColumns=True,
    )
    counts = observations.groupBy("host").agg(
        total("pages").alias("pages"),
        count("bad").alias("trials"),
        total("bad").alias("bad"),
    )
    with temporary_store(pages.sparkSession) as store_temp:
        hosts = store(
            _compute_posteriors(
                store_temp(counts.withColumns(_host_ancestors(compound_suffixes))),
                _LEVELS,
                store_temp,
            )
        )
    reputations = hosts.select(
        "host",
        "domain",
        col("trials").alias("labelled_pages"),
        expr("alpha / (alpha + beta)").alias("bad_rate"),
        beta_lower_bound(col("alpha"), col("beta"), confidence).alias("bad_rate_bound"),
    )

    parsed = pages.withColumns({"host": url_host(), "path": url_path()})
    rule = _longest_matching_rule(rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return salted_join(
        parsed, reputations, "host", hosts.select("host", "pages")
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def url_host() -> Column:
    """Extract the host from ``url`` (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = regexp_extract(coalesce("url", lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path from ``url`` (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(coalesce("url", lit("")), "://[^/?#]*([^?#]*)", 1)


def fails_content_check(
    spam_words: Sequence[str] = SPAM_WORDS, max_symbol_ratio: float = 0.05
) -> Column:
    """Flag pages whose ``html`` text contains a spam word or too many symbols. Null HTML returns null.

    Provides page outcomes for crawls without human labels. The heuristic is noisy on a single
    page, which is why hosts are scored across many pages.
    """
    text = regexp_replace(
        "html", r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", " "
    )
    n_symbols = regexp_count(text, lit(r"[|!$%*#]"))
    return (n_symbols > max_symbol_ratio * length(text)) | text.rlike(
        rf"(?i)\b(?:{'|'.join(spam_words)})\b"
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value a beta variable exceeds with probability ``confidence``, using Paulson's approximation.

    Its odds are a ratio of two gamma variables, whose cube roots are approximately normal. This
    breaks down for ``alpha`` below 1, where the gamma's lower tail is approximated by x^alpha / 0.9.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z**2 * a
    root = margin / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * margin))
    low = when((alpha >= 1) & (margin > 0), alpha * root**3).otherwise(
        F.pow(0.9 * (1 - confidence), 1 / alpha)
    )
    return 1 - beta / (beta + low)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _host_ancestors(compound_suffixes: Collection[str]) -> dict[str, Column]:
    """Derive the hierarchy levels above ``host``, ignoring user info and port. An IP address is its own domain."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"\A(?:[0-9.]+\z|\[)")
    suffix = substring_index(hostname, ".", -1)
    domain = substring_index(hostname, ".", -2)
    for n_labels in sorted(
        {compound_suffix.count(".") + 1 for compound_suffix in compound_suffixes}
    ):
        candidate = substring_index(hostname, ".", -n_labels)
        is_suffix = candidate.isin(*compound_suffixes)
        suffix = when(is_suffix, candidate).otherwise(suffix)
        domain = when(
            is_suffix, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    return {
        "domain": when(is_ip_address, hostname).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "web": lit(""),
    }


def _compute_posteriors(
    nodes: DataFrame, levels: Sequence[str], store_fn: Materializer
) -> DataFrame:
    """Add posterior ``alpha`` and ``beta`` to the nodes at ``levels[0]``, given their ``trials`` and ``bad`` counts.

    Counts are aggregated up the hierarchy and priors are propagated down. A node's pages are
    correlated, so its effective sample size for the parent is capped at about ``strength``; this
    stops one huge host from dominating its domain. A node's prior is the parent's posterior minus
    the node's own contribution, to avoid double counting.
    """
    if len(levels) == 1:
        return nodes.withColumns(
            {"alpha": expr("bad + 0.5D"), "beta": expr("trials - bad + 0.5D")}
        )
    parent = levels[1]
    strength = _estimate_prior_strength(nodes, parent)
    discount = (strength + 1) / (strength + col("trials"))
    effective_trials = col("trials") * discount
    effective_bad = col("bad") * discount
    parents = store_fn(
        nodes.groupBy(*levels[1:]).agg(
            F.sum(effective_trials).alias("trials"),
            F.sum(effective_bad).alias("bad"),
            count("*").alias("children"),
        )
    )
    parent_posteriors = _compute_posteriors(parents, levels[1:], store_fn).select(
        parent, "alpha", "beta"
    )

    other_trials = col("alpha") + col("beta") - effective_trials
    mean = (col("alpha") - effective_bad) / other_trials
    # Weaken the prior to account for uncertainty in the parent's own estimate.
    weight = strength * other_trials / (strength + other_trials + 1)
    return salted_join(
        nodes, parent_posteriors, parent, parents.select(parent, "children")
    ).withColumns(
        {
            "alpha": weight * mean + col("bad"),
            "beta": weight * (1 - mean) + col("trials") - col("bad"),
        }
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial's alpha + beta from overdispersion among siblings (method of moments)."""
    siblings = (
        nodes.filter("trials > 0")
        .selectExpr(parent, "double(trials) AS n", "double(bad) AS b")
        .groupBy(parent)
    )
    excess, max_excess = (
        siblings.agg(
            expr("sum(b * b / n) - sum(b) * sum(b) / sum(n)").alias("scatter"),
            expr("sum(b) * sum(n - b) / sum(n) / greatest(sum(n) - 1, 1)").alias(
                "variance"
            ),
            expr("sum(n) - sum(n * n) / sum(n)").alias("size"),
            expr("count(*) - 1").alias("freedom"),
        )
        .selectExpr(
            "sum(scatter - variance * freedom)", "sum(variance * (size - freedom))"
        )
        .first()
    )
    if not max_excess or max_excess < 1e-6:
        return _USUAL_STRENGTH
    return (
        min(max(max_excess / excess - 1, _LEAST_STRENGTH), _MOST_STRENGTH)
        if excess > 0
        else _MOST_STRENGTH
    )
