import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.llm.made_up import prose, run_reference_sql, table, write_corpus
from wardlake.llm.queries import URL_RULES, url_verdicts
from wardlake.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls

# Synthetic URLs, some intentionally malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://example.com?next=/en/",
    "https://WWW.Example.COM/en/x#/y",
    "https://a.www.example.com/en/",
    "https://wwww.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:8080/en/",
    "x://É.net/es/\nmore?u=http://com/",
    "://net/fr/" + "long" * 50_000,
]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_rules_match_reference_sql_and_every_page_has_a_verdict(
    spark, sample, tmp_path, corpus
):
    folder = (
        sample
        if corpus == "sample"
        else write_corpus(tmp_path, pages=enumerate(EDGE_CASE_URLS * (corpus == "odd")))
    )
    classified_df = url_verdicts(spark, folder)
    assert_tables_equal(
        classified_df.select("page_id", "host", "path", "rule"),
        run_reference_sql("url_rules", folder),
    )
    valid_outcomes = {
        (None, ALLOW),
        (None, BLOCK),
        *[(rule.name, rule.verdict) for rule in URL_RULES],
    }
    assert (
        set(to_normalized_rows(classified_df.select("rule", "verdict")))
        <= valid_outcomes
    )


def test_model_generalizes_to_hosts_without_a_matching_rule(spark):
    def make_url(host: str, is_spam: bool, seed: int) -> str:
        title = prose(seed, 3).strip(".").replace(" ", "-")
        return f"https://{host}.test/" + (
            f"win-casino-bonus/{seed}?aff={seed**2}"
            if is_spam
            else f"news/{title}.html"
        )

    labeled = [
        (seed, make_url(f"s{seed}.{['good', 'bad'][seed % 2]}", seed % 2, seed))
        for seed in range(300)
    ]
    unlabeled = [
        (seed, make_url(f"s{seed}.new", seed % 2, seed)) for seed in range(300, 400)
    ]
    pages_df = table(spark, "pages", labeled + unlabeled + unlabeled[:5]).withColumns(
        {"host": lit(1), "verdict": lit("mine")}
    )
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    ).filter("rule IS NULL")
    expected = sorted(
        (seed, [ALLOW, BLOCK][seed % 2]) for seed, _ in unlabeled + unlabeled[:5]
    )
    assert to_normalized_rows(classified_df.select("page_id", "verdict")) == expected


def test_allows_all_urls_when_there_are_no_rules(spark):
    classified_df = classify_urls(table(spark, "pages", enumerate(EDGE_CASE_URLS)), [])
    assert set(
        to_normalized_rows(classified_df.select("verdict", "block_probability"))
    ) == {(ALLOW, 0.5)}


@pytest.mark.parametrize(("order", "padding"), [(1, 1), (6, 1), (3, 5_000)])
def test_log_ratios_use_ngram_counts_from_all_urls_regardless_of_size(
    spark, order, padding
):
    # Synthetic URLs. With the largest padding, the blocked URLs total 3 MB.
    urls = {
        f"http://b.test/{seed**3}/" + f"{seed:03}-z" * padding: BLOCK
        for seed in range(120)
    }
    urls |= {f"http://A.test/é/{seed**2}": ALLOW for seed in range(120)}
    unseen_urls = ["http://c.test/343/007-z", "ÿ?", "HTTP://a.test/é/49"]

    def count_ngrams(url: str) -> Counter:
        symbols = b"\xff" * (order - 1) + url.encode().lower()
        return Counter(
            symbols[start : start + order] for start in range(len(symbols) - order + 1)
        )

    counts_by_context = defaultdict(Counter)
    for url, verdict in urls.items():
        for ngram, count in (
            count_ngrams(url).items() if zlib.crc32(url.encode()) % 5 else ()
        ):
            for start in range(order):
                counts_by_context[verdict, ngram[start:-1]][ngram[-1]] += count

    def log_likelihood(verdict: str, ngram: bytes) -> float:
        probability = 1 / 257
        for start in reversed(range(order)):
            if (counts := counts_by_context[verdict, ngram[start:-1]]).total() >= 4:
                probability = (counts[ngram[-1]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    def log_ratio(url: str) -> float:
        ratios = [
            log_likelihood(BLOCK, ngram) - log_likelihood(ALLOW, ngram)
            for ngram in count_ngrams(url).elements()
        ]
        return sum(ratios) / len(ratios)

    model = fit_url_model(
        spark.createDataFrame(list(urls.items()), "url string, verdict string"), order
    )
    classified_df = classify_urls(
        table(spark, "pages", enumerate(unseen_urls)), [], model
    )
    assert dict(
        to_normalized_rows(classified_df.select("url", "log_ratio"))
    ) == pytest.approx({url: log_ratio(url) for url in unseen_urls})
