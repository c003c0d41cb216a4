import re
from dataclasses import replace
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymart.llm import host_reputation, queries
from tallymart.llm.beta import beta_quantiles
from tallymart.llm.host_reputation import fit_reputation, label_pages, with_url_verdicts
from tallymart.llm.urls import host_levels, match_longest_rule, url_host, url_path
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import generate_text, read_sample_rows


def reference_parse_url(url: str | None) -> tuple[str, str, str | None]:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        rule.name
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def make_page_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build synthetic labelled pages from each host's ``(bad pages, total pages)`` counts."""
    pages = [
        (f"http://{host}/{page}", bool(page < bad_count))
        for host, (bad_count, total_count) in host_counts.items()
        for page in range(total_count)
    ]
    pages += [(None, True), ("http://a.test", None)]
    return create_local_df(spark, pages, "url string, bad boolean")


def test_url_parsing_and_rules_match_reference_on_edge_cases(spark):
    urls = [
        None,
        "example.net/en/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
        "HTTP://WWW.Example.NET/en/x#y?z",
        "http://badexample.net/en/",
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "http://É.org/fr/a\nb?next=http://example.com/de/",
        "http://example.com.evil.test/de/",
    ]
    host, path = url_host("url"), url_path("url")
    rule = match_longest_rule(host, path, queries.URL_RULES)["name"]
    result_df = create_local_df(spark, enumerate(urls), "n int, url string").select(
        "n", host, path, rule
    )
    assert [row[1:] for row in rows(result_df)] == [
        reference_parse_url(url) for url in urls
    ]


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "user@a.b.example.com.:8080": ("a.b.example.com", "example.com", "com"),
        "www.example.co.uk": ("www.example.co.uk", "example.co.uk", "co.uk"),
        "192.0.2.1:80": ("192.0.2.1", "192.0.2.1", ""),
        "localhost": ("localhost", "localhost", "localhost"),
        "": ("", "", ""),
    }
    result_df = create_local_df(spark, zip(expected), "host string").withColumns(
        host_levels(col("host"))
    )
    assert {row[0]: row[1:] for row in rows(result_df)} == expected


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(30, rng.beta(0.3 * 8, 0.7 * 8, 600))
    host_counts = {
        f"h{i}.d{i % 5}.test": (count, 30) for i, count in enumerate(bad_counts)
    }
    reputation = fit_reputation(make_page_outcomes(spark, host_counts))
    assert reputation.strengths["site"] == pytest.approx(8, rel=0.2)
    assert reputation.overall == pytest.approx(0.3, abs=0.05)


def test_hosts_with_few_labels_shrink_toward_parent_prior(spark):
    host_counts = {f"h{n}.good{n % 10}.test": (n % 3, 20) for n in range(100)}
    host_counts |= {f"h{n}.spam.test": (20 - n % 3, 20) for n in range(50)}
    host_counts |= {
        "once.good0.test": (1, 1),
        "hacked.good1.test": (55, 60),
        "fine.spam.test": (1, 60),
    }
    expected = {
        "http://once.good0.test/": "allow",
        "http://hacked.good1.test/": "block",
        "http://new.good1.test/": "allow",
        "http://new.spam.test/": "block",
        "http://H1.spam.test:8080/": "block",
        "http://fine.spam.test/": "allow",
        "http://unknown.example/": "allow",
        None: "allow",
    }
    pages_df = create_local_df(spark, zip(expected), "url string")
    scored_rows = with_url_verdicts(
        pages_df, fit_reputation(make_page_outcomes(spark, host_counts))
    ).collect()
    assert {row.url: row.verdict for row in scored_rows} == expected
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in scored_rows)


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_forms(probability):
    shape = np.geomspace(1e-3, 1e9, 600)
    ones = np.ones(600)
    expected_varying_a = probability ** (1 / shape)
    expected_varying_b = 1 - (1 - probability) ** (1 / shape)
    assert beta_quantiles(shape, ones, probability) == pytest.approx(
        expected_varying_a, abs=1e-3
    )
    assert beta_quantiles(ones, shape, probability) == pytest.approx(
        expected_varying_b, abs=1e-3
    )


def test_beta_quantiles_invert_binomial_tail():
    a, b = np.random.default_rng(2).integers(1, 300, (2, 50)).tolist()
    for alpha, beta, quantile in zip(
        a, b, beta_quantiles(np.array(a), np.array(b), 0.05)
    ):
        n = alpha + beta - 1
        tail = sum(
            comb(n, k) * quantile**k * (1 - quantile) ** (n - k)
            for k in range(alpha, n + 1)
        )
        assert tail == pytest.approx(0.05, abs=1e-3)


def test_beta_quantiles_handle_empty_and_degenerate_inputs():
    assert len(beta_quantiles(np.empty(0), np.empty(0), 0.05)) == 0
    assert beta_quantiles(np.array([0, 9]), np.array([9, 0]), 0.05) == pytest.approx(
        [0, 1]
    )


@pytest.mark.parametrize(("bad", "verdict"), [(3, "allow"), (4, "block")])
def test_blocks_host_only_at_required_confidence(spark, monkeypatch, bad, verdict):
    monkeypatch.setattr(host_reputation, "DEFAULT_STRENGTH", 2.0)
    flat_prior = replace(
        fit_reputation(make_page_outcomes(spark, {"only.test": (bad, bad)})),
        overall=0.5,
    )
    pages_df = create_local_df(spark, [("http://only.test/",)], "url string")
    scored_row = with_url_verdicts(pages_df, flat_prior, confidence=0.95).first()
    assert scored_row.bad_share_bound == pytest.approx(
        0.05 ** (1 / (bad + 1)), abs=1e-3
    )
    assert scored_row.verdict == verdict


def test_labels_pages_by_visible_text(spark):
    pages = [
        (
            "prose",
            f"<style>{'#a *' * 50}</style><p>{generate_text(1, 30)} &amp;</p><!-- $$$$$ --><a",
        ),
        ("symbols", f"<p>{generate_text(1, 30).replace(' ', ' | ')}</p>"),
        ("script", f"<script>{generate_text(1, 30)}"),
        ("unfetched", None),
    ]
    labelled_df = label_pages(create_local_df(spark, pages, "url string, html string"))
    assert dict(rows(labelled_df)) == {"prose": False, "symbols": True, "script": True}


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages")
    expected = [(page["page_id"], *reference_parse_url(page["url"])) for page in pages]
    result_rows = queries.host_reputation_filter(spark, sample_dir).collect()
    assert sorted(row[:4] for row in result_rows) == sorted(expected)
    rule_verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in result_rows:
        reputation_verdict = "block" if row.bad_share_bound > 0.5 else "allow"
        assert row.verdict == rule_verdicts.get(row.rule, reputation_verdict)
