"""The character models against a textbook Kneser-Ney, and the identifier on held-out texts of invented languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from setsearch.llm import kneser_ney
from setsearch.llm.kneser_ney import prefix_hashes, compute_text_bits
from setsearch.llm.language_id import LanguageIdentifier, cross_entropies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    collect_by_doc_id,
    prose,
)


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    return [
        word[max(0, end - order) : end]
        for word in padded
        for end in range(2, len(word) + 1)
    ]


def compute_reference_entropy(training: str, text: str, order: int) -> float:
    counts = Counter(extract_ngrams(training, order))
    counts.update(
        seen[1:]
        for seen in {
            ngram[start:] for ngram in counts for start in range(len(ngram) - 1)
        }
    )

    def probability(ngram: str) -> float:
        lower = probability(ngram[1:]) if len(ngram) > 1 else 2.0**-17
        same_order = {
            other: count for other, count in counts.items() if len(other) == len(ngram)
        }
        followers = [
            count for other, count in same_order.items() if other[:-1] == ngram[:-1]
        ]
        rare = Counter(same_order.values())
        discount = (rare[1] + 1) / (rare[1] + 2 * rare[2] + 2)
        if not followers:
            return lower
        return (
            max(counts[ngram] - discount, 0) + discount * len(followers) * lower
        ) / sum(followers)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


def make_training_documents(spark):
    languages = ["ka", "or"] * 60
    texts = [prose(seed, 60, language) for seed, language in enumerate(languages)]
    return documents(
        spark,
        [*texts, None, "123", prose(0, 60, "zé")],
        languages=[*languages, "ka", "digits", None],
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(make_training_documents(spark), order=4)


def test_cross_entropy_is_that_of_interpolated_kneser_ney(identifier):
    training = " ".join(prose(seed, 60, "or") for seed in range(1, 120, 2))
    texts = [prose(500, 6, "or"), prose(501, 4, "ka"), "A, Ж!"]
    entropies = cross_entropies(
        *compute_text_bits(identifier.models, pa.array(texts), order=4)
    )
    assert identifier.languages == ["ka", "or"]
    assert entropies[:, 1] == pytest.approx(
        [compute_reference_entropy(training, text, 4) for text in texts]
    )


def test_a_pruned_model_is_small_and_still_adds_up_to_one(spark):
    models = LanguageIdentifier.fit(
        make_training_documents(spark), order=3, max_ngrams=400
    ).models
    assert 0 < sum(len(model._ngrams) for model in models) <= 200
    for context in ("ak", " \0", "qq"):
        points = np.column_stack(
            [np.arange(1, 2**17 + 1), np.tile([*map(ord, context)], (2**17, 1))]
        )
        assert np.exp2(
            -models[0].bits(*prefix_hashes(points.astype(np.uint32)))
        ).sum() == pytest.approx(1)


def test_ngrams_beyond_the_broadcast_count_all_the_same(spark, identifier, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_BLOCK_NGRAMS", 100)
    split = LanguageIdentifier.fit(
        make_training_documents(spark), order=4, max_ngrams=400
    )
    assert split.limits == pytest.approx(identifier.limits)

    texts = [
        prose(700 + seed, 12, language)
        for seed, language in enumerate(["ka", "or", "zé"] * 2)
    ]
    docs, columns = documents(spark, [*texts, *EDGE_CASE_TEXTS]), (
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )
    expected = [
        pytest.approx(row)
        for row in collect_by_doc_id(identifier.identify(docs), *columns)
    ]
    assert collect_by_doc_id(split.identify(docs), *columns) == expected

    docs = make_edge_case_documents(spark, prose(1))
    kept = split.drop_rejected(docs)
    assert kept.columns == docs.columns and collect_by_doc_id(kept, "doc_id") == [
        None,
        1,
        1,
    ]


def test_known_languages_are_kept_and_others_rejected(spark, identifier):
    languages = ["ka", "or", "zé"] * 20
    texts = [
        prose(1_000 + seed, 5 + seed**2, language)
        for seed, language in enumerate(languages)
    ]
    found = collect_by_doc_id(
        identifier.identify(documents(spark, texts)), "lang_pred", "rejected", "score"
    )
    for language, (predicted, rejected, score) in zip(languages, found):
        if language == "zé":
            assert rejected and predicted in ("ka", "or") and 0 <= score < 0.5
        else:
            assert not rejected and predicted == language and 0.9 < score <= 1


def test_a_language_of_one_document_still_rejects(spark):
    # Both rare labels are made up; the second is on a word that a large language explains better.
    texts = [prose(1, 60, "zé"), "kaki"]
    rare = documents(spark, texts, languages=["zé", "stray"])
    assert rare.where("pmod(xxhash64(text), 10) = 0").isEmpty()
    fitted = LanguageIdentifier.fit(make_training_documents(spark).unionAll(rare))
    assert len(fitted.languages) == 4 and np.isfinite(fitted.limits).all()

    unknown = "Это предложение написано на языке, которого нет среди выученных"
    docs = documents(spark, [texts[0], prose(2, 60, "zé"), prose(3, 60, "ka"), unknown])
    assert collect_by_doc_id(fitted.identify(docs), "rejected") == [
        False,
        False,
        False,
        True,
    ]


def test_only_texts_without_a_letter_are_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "́ 1́"]
    found = collect_by_doc_id(identifier.identify(documents(spark, texts)), "lang_pred")
    assert [language == "und" for language in found] == [
        not regex.search(r"\p{L}", text or "") for text in texts
    ]


def test_awkward_and_empty_tables(spark, identifier):
    docs = make_edge_case_documents(spark, prose(1))
    assert collect_by_doc_id(identifier.identify(docs), "lang_pred", "rejected") == [
        ("or", False)
    ] * 3 + [("und", True)]
    assert (
        collect_by_doc_id(identifier.drop_rejected(docs), "rejected") == ["clash"] * 3
    )
    assert (
        collect_by_doc_id(
            LanguageIdentifier.fit(docs).identify(docs), "lang_pred", "score"
        )
        == [("und", 0.0)] * 4
    )
    assert identifier.identify(docs.limit(0)).isEmpty()


def test_equally_near_languages_go_by_name(spark):
    docs = documents(spark, ["same words"] * 2, languages=["b", "a"])
    assert (
        collect_by_doc_id(
            LanguageIdentifier.fit(docs).identify(docs), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )
