"""Test URL rules against hand-written cases, and the model on unseen sites. All URLs are synthetic."""

import math
import re
import zlib

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import lit

from setsearch.llm.queries import URL_RULES
from setsearch.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from setsearch.llm.url_labels import build_seed_labels
from setsearch.sources.files import create_literal_df
from tests.support import collect_sorted_tuples


def pages(spark, urls):
    df = create_literal_df(spark, list(enumerate(urls)), "page_id long, url string")
    return df.withColumns(
        {name: lit("clash") for name in ("host", "features", "probability", "verdict")}
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/A?x=/#y": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "://com/de/://org/": ("com", "/de/://org/", "com/de/", BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    result_df = UrlFilter(None).judge(pages(spark, cases), URL_RULES)
    assert [row[1:5] for row in collect_sorted_tuples(result_df)] == list(
        cases.values()
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    assert collect_sorted_tuples(
        UrlFilter(None).judge(pages(spark, ["http://a.org/xy"]), rules), "rule"
    ) == [("org/xy",)]
    with pytest.raises(ValueError, match="allows or blocks"):
        UrlFilter(None).judge(pages(spark, []), [UrlRule("maybe", "org")])


def test_seed_model_generalises_to_unseen_sites(spark):
    blocked_sites = [
        "casino-night.test/slots",
        "pills-4u.test/buy",
        "adult-tube.test/",
        "ads-pixel.test/click",
    ]
    allowed_sites = [
        "pottery-club.test/glazes",
        "ferry-times.test/",
        "qzx.test/7",
        f"maps.test/{'north/' * 5_000}",
    ]
    url_filter = UrlFilter.fit(build_seed_labels(spark))
    urls = [f"https://{site}" for site in blocked_sites + allowed_sites]
    result_df = url_filter.judge(
        pages(spark, [*urls, None]).unionAll(pages(spark, urls[:1]))
    )
    assert [
        verdict for _, verdict in collect_sorted_tuples(result_df, "page_id", "verdict")
    ] == [BLOCK] * 5 + [ALLOW] * 4 + [BLOCK]
    assert url_filter.judge(pages(spark, [])).isEmpty()


def test_scores_match_logistic_regression_on_hashed_ngrams_and_meet_held_out_auc(spark):
    def extract_site(url: str) -> bytes:
        return re.search(r"//(?:www\.|m\.|blog\.)?([^.]+)", url)[1].encode()

    labels = collect_sorted_tuples(build_seed_labels(spark))
    held_out = [
        label for label in labels if zlib.crc32(extract_site(label[0])) % 3 == 0
    ]
    url_filter = UrlFilter.fit(
        create_literal_df(
            spark, sorted({*labels} - {*held_out}), "url string, verdict string"
        )
    )
    hashing_tf = HashingTF(numFeatures=url_filter.model.numFeatures)
    weights = url_filter.model.coefficients.toArray()

    def compute_expected_score(host: str, path: str) -> float:
        ngram_specs = [
            (tag, text, width)
            for tag, text in (("h", f".{host}/"), ("p", f"{path}/"))
            for width in (3, 4, 5)
        ]
        ngrams = {
            tag + text[start : start + width]
            for tag, text, width in ngram_specs
            for start in range(len(text) - width + 1)
        }
        buckets = sorted({*map(hashing_tf.indexOf, ngrams)})
        return 1 / (
            1
            + math.exp(
                -url_filter.model.intercept
                - weights[buckets].sum() / math.sqrt(len(buckets))
            )
        )

    results = collect_sorted_tuples(
        url_filter.judge(pages(spark, [url for url, _ in held_out]))
    )
    assert [row[-1] for row in results[::15]] == pytest.approx(
        [compute_expected_score(*row[1:3]) for row in results[::15]]
    )
    block_scores, allow_scores = (
        [row[-1] for row in results if held_out[row[0]][1] == verdict]
        for verdict in (BLOCK, ALLOW)
    )
    assert sum(
        block_score > allow_score
        for block_score in block_scores
        for allow_score in allow_scores
    ) > 0.85 * len(block_scores) * len(allow_scores)


def test_single_class_labels_produce_no_model(spark):
    rows = [
        ("http://a.test/", BLOCK),
        (None, ALLOW),
        ("http://b.test/", None),
        ("http://c.test/", "unsure"),
    ]
    assert (
        UrlFilter.fit(
            create_literal_df(spark, rows, "url string, verdict string")
        ).model
        is None
    )
