"""Block-max WAND against scoring everything, and leaks planted in made-up documents."""

import math
from collections import Counter

import numpy as np
import pytest

from setsearch.llm import wand
from setsearch.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    get_executed_plan,
    prose,
)

BENCHMARK_ITEMS = [prose(seed, 20 + seed) for seed in range(30)]


def benchmark(spark, texts):
    return documents(spark, texts).selectExpr("doc_id AS item_id", "text")


def collect_leaked_item_ids(found) -> list[list[int]]:
    return [
        [leak.item_id for leak in leaks] for leaks in collect_by_doc_id(found, "leaks")
    ]


@pytest.mark.parametrize("block_items", [1, 4, 16, 100])
@pytest.mark.parametrize("threshold", [0.2, 1.5, 2.5, 99.0])
def test_wand_finds_exactly_the_items_above_the_threshold(
    monkeypatch, block_items, threshold
):
    monkeypatch.setattr(wand, "_BATCH_CURSORS", 900)
    rng = np.random.default_rng(block_items)
    impacts = rng.random((40, 57)) * (
        rng.random((40, 57)) < np.linspace(0.1, 0.6, 40)[:, None]
    )
    queries = rng.random((70, 40)) < np.linspace(0, 0.4, 70)[:, None]
    index = wand.BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_items)
    found = np.zeros((70, 57))
    scores = queries @ impacts
    query, item, score = index.search(*np.nonzero(queries), threshold)
    np.add.at(found, (query, item), score)
    assert found == pytest.approx(np.where(scores >= threshold, scores, 0))


def test_scores_are_bm25_as_a_share_of_the_items_own(spark):
    items = ["a b c c d", "a e f", "a b g h i j k"]
    passage = "c a b z e"
    counts = [Counter(item.split()) for item in items]

    def bm25(query: str, own: Counter) -> float:
        saturation = 1.2 * (0.25 + 0.75 * own.total() / 5)
        spreads = {
            term: sum(term in other for other in counts) for term in query.split()
        }
        idf = {
            term: math.log(1 + (3 - spread + 0.5) / (spread + 0.5))
            for term, spread in spreads.items()
        }
        return sum(
            weight * own[term] * 2.2 / (own[term] + saturation)
            for term, weight in idf.items()
        )

    anything = LeakCriteria(min_score=0.01, min_overlap=0, min_words=1)
    [leaks] = collect_by_doc_id(
        find_leaks(documents(spark, [passage]), benchmark(spark, items), anything, 6),
        "leaks",
    )
    expected = {
        number: bm25(passage, own) / bm25(items[number], own)
        for number, own in enumerate(counts)
    }
    assert {leak.item_id: leak.score for leak in leaks} == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [400, 10**6])
def test_leaks_are_found_wherever_they_stand_and_however_they_are_dressed(
    spark, index_words
):
    unspaced = "東京で一番高い建物の名前は何ですか"
    planted = [
        (f"{prose(99, place)} {BENCHMARK_ITEMS[29]} {prose(98, 200)}", [29])
        for place in range(0, 140, 3)
    ]
    planted += [
        (f"{prose(97, 30_000)}\n{BENCHMARK_ITEMS[3]}", [3]),
        (
            f"{BENCHMARK_ITEMS[7]} {prose(96, 300)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[7]}",
            [2, 7],
        ),
        ("—".join(BENCHMARK_ITEMS[4].upper().split()), [4]),
        (apply_random_edits(BENCHMARK_ITEMS[20], 0, 3), [20]),
        (f"問題：{unspaced}？", [30]),
        (" ".join(sorted(BENCHMARK_ITEMS[5].split())), []),
        (" ".join(BENCHMARK_ITEMS[25].split()[:8]), []),
        ("Yes, or no?", [33]),
        ("yes or perhaps no", []),
        *(
            (text, [])
            for text in [
                *EDGE_CASE_TEXTS,
                *(prose(seed, 500) for seed in range(100, 120)),
            ]
        ),
    ]
    docs = documents(spark, [text for text, _ in planted])
    items = benchmark(spark, [*BENCHMARK_ITEMS, unspaced, None, "", "yes or no"])
    assert collect_leaked_item_ids(
        find_leaks(docs, items, index_words=index_words)
    ) == [leaked for _, leaked in planted]


def test_question_and_answer_are_verified_apart(spark):
    question = "Which river runs through the old town of Invented Falls?"
    short = "Name the three invented moons"
    rows = [
        (1, question, "the Quill"),
        (2, short, "Ombra, Tessel and Varn"),
        (3, prose(1, 9), None),
    ]
    items = spark.createDataFrame(
        rows + rows, "item_id long, question string, answer string"
    )
    texts = [
        f"{question} It is the Quill.",
        question,
        "the Quill",
        short,
        f"{short}: Ombra, Tessel and Varn",
    ]
    found = collect_by_doc_id(find_leaks(documents(spark, texts), items), "leaks")
    assert [
        [(leak.item_id, leak.question_overlap, leak.answer_overlap) for leak in leaks]
        for leaks in found
    ] == [
        [(1, 1.0, 1.0)],
        [(1, 1.0, 0.0)],
        [],
        [],
        [(2, 1.0, 1.0)],
    ]


def test_a_question_or_an_answer_leaks_alone_however_long_the_other_is(spark):
    rows = [(1, prose(1, 9), prose(2, 70)), (2, prose(3, 70), prose(4, 8))]
    items = spark.createDataFrame(rows, "item_id long, question string, answer string")
    docs = documents(
        spark, [f"{prose(90)} {part} {prose(91)}" for part in (rows[0][1], rows[1][2])]
    )
    [question], [answer] = collect_by_doc_id(find_leaks(docs, items), "leaks")
    assert (question.item_id, question.question_overlap, question.answer_overlap) == (
        1,
        1.0,
        0.0,
    )
    assert (answer.item_id, answer.question_overlap, answer.answer_overlap) == (
        2,
        0.0,
        1.0,
    )
    assert drop_contaminated(docs, items).isEmpty()


def test_retrieval_loses_nothing_that_the_check_accepts(spark):
    # The stock words are in many items, so they make most of a question and hardly any of its score.
    stock = prose(50, 14).split()
    items = [text.split() for text in BENCHMARK_ITEMS] + [
        stock + prose(seed, 16).split() for seed in range(60, 80)
    ]
    items = [[word.strip(",.") for word in item] for item in items]
    pieces = [stock]
    for item in items:
        half = len(item) // 2
        pieces += [
            item[:half],
            item[half:],
            item[half // 2 :][:half],
            item[-(len(item) // 3) :],
        ]

    def present_words(part: list[str], piece: list[str]) -> int:
        text = f" {' '.join(word.strip(',.') for word in piece)} "
        found = [
            f" {' '.join(part[start : start + 3])} " in text
            for start in range(len(part) - 2)
        ]
        return len(part) * (sum(found) / len(found) >= 0.6)

    def has_leaked(item: list[str], piece: list[str]) -> bool:
        cut = math.ceil(len(item) * 2 / 3)
        return present_words(item[:cut], piece) + present_words(item[cut:], piece) >= 8

    expected = [
        [number for number, item in enumerate(items) if has_leaked(item, piece)]
        for piece in pieces
    ]
    found = find_leaks(
        documents(spark, [*map(" ".join, pieces)]),
        benchmark(spark, [*map(" ".join, items)]),
    )
    assert [
        sorted(leaked) for leaked in collect_leaked_item_ids(found)
    ] == expected and len(expected[0]) == 20


def test_verdicts_equal_brute_force_for_items_of_any_length_whatever_the_other_items(
    spark,
):
    lengths = [1, 2, 3, 7, 8, 9, 30, 64, 65, 200, 1_000]
    items = [[f"w{length}x{place}" for place in range(length)] for length in lengths]
    texts = [["filler"] * 61 + item + ["filler"] * 5 for item in items] + [
        item[:-1] for item in items
    ]
    for gap in (1, 100, 300):
        texts += [
            item[: len(item) // 3]
            + ["filler"] * gap
            + item[len(item) // 3 : -len(item) // 3]
            for item in items
        ]

    def share(part: list[str], passage: list[str], width: int) -> float:
        held, wanted = (
            list(zip(*(words[skip:] for skip in range(width))))
            for words in (passage, part)
        )
        return len({*held} & {*wanted}) / len(wanted)

    def has_leaked(item: list[str], text: list[str]) -> bool:
        if len(item) < 8:
            return share(item, text, len(item)) == 1
        stride = max(64, 2 ** math.ceil(math.log2(len(item))))
        cut = math.ceil(len(item) * 2 / 3)
        return any(
            sum(
                len(part)
                for part in (item[:cut], item[cut:])
                if share(part, passage, min(3, len(part))) >= 0.6
            )
            >= 8
            for passage in (
                text[start : start + 2 * stride]
                for start in range(0, len(text), stride)
            )
        )

    expected = [
        [number for number, item in enumerate(items) if has_leaked(item, text)]
        for text in texts
    ]
    assert expected[: len(items)] == [[number] for number in range(len(items))]
    for count in (len(items), 7):
        found = find_leaks(
            documents(spark, [*map(" ".join, texts)]),
            benchmark(spark, [*map(" ".join, items[:count])]),
        )
        assert collect_leaked_item_ids(found) == [
            [number for number in leaked if number < count] for leaked in expected
        ]


def test_a_short_question_and_answer_leak_only_together(spark):
    items = spark.createDataFrame(
        [(1, "Who wrote it?", "Nobody Real")],
        "item_id long, question string, answer string",
    )
    docs = documents(
        spark,
        ["Who wrote it? Answer: Nobody Real", "Who wrote it?", "Nobody real wrote it"],
    )
    assert collect_leaked_item_ids(find_leaks(docs, items)) == [[1], [], []]


def test_awkward_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, BENCHMARK_ITEMS[0])
    items = benchmark(spark, BENCHMARK_ITEMS)
    assert collect_leaked_item_ids(find_leaks(docs, items)) == [[0], [0], [0], []]
    assert collect_leaked_item_ids(
        find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS[:1]), index_words=7)
    ) == [[0], [0], [0], []]
    kept = drop_contaminated(docs, items)
    assert collect_by_doc_id(kept, "doc_id", "leaks") == [
        (2, "clash")
    ] and "Exchange" not in get_executed_plan(kept)
    assert (
        drop_contaminated(docs, items.limit(0)).count() == 4
        and find_leaks(docs.limit(0), items).isEmpty()
    )
