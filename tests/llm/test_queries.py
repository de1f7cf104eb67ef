"""End-to-end tests of the corpus jobs and pipeline, on the sample corpus plus edge-case texts and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from setsearch.llm import definitions, queries
from setsearch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from setsearch.llm.tasks import written
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document_table,
    apply_random_edits,
    collect_by_doc_id,
    junk,
    encode_with_reference_tokenizer,
    library_tokenizer,
    prose,
    run_sql,
    write_corpus,
)
from tests.support import diff_results

DOCUMENT_JOBS = [
    queries.quality_scores,
    queries.document_languages,
    queries.bpe_round_trips,
    queries.stored_token_ids,
    queries.document_token_counts,
    queries.benchmark_leaks,
    queries.near_duplicate_groups,
    queries.rule_verdicts,
    queries.mixed_sources,
    queries.manifest_proofs,
    queries.token_alignments,
]


def read_column(data_dir: str, table_name: str, column_name: str) -> list:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.rule_verdicts, definitions.TEXT_STATISTICS_SQL),
        (queries.url_verdicts, definitions.LONGEST_URL_RULES_SQL),
    ],
    ids=["near_duplicate_groups", "rule_verdicts", "url_verdicts"],
)
def test_jobs_match_reference_sql(spark, corpus, job, statement):
    expected = run_sql(statement, corpus)
    assert (
        diff_results(
            job(spark, corpus).toArrow().select(range(expected.num_columns)), expected
        )
        is None
    )


def test_token_jobs_match_reference_tokenizer(spark, corpus):
    texts = read_column(corpus, "documents", "text")
    ids_per_doc = [
        encode_with_reference_tokenizer(WORD_TOKENIZER, text) for text in texts
    ]
    decoded_texts = library_tokenizer(WORD_TOKENIZER).decode_batch(
        ids_per_doc, skip_special_tokens=False
    )
    assert collect_by_doc_id(
        queries.bpe_round_trips(spark, corpus),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(token_ids),
            hashlib.sha256(np.array(token_ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for token_ids, text in zip(ids_per_doc, decoded_texts)
    ]
    offsets = np.cumsum([0, *(len(token_ids) + 1 for token_ids in ids_per_doc)])
    assert collect_by_doc_id(
        queries.stored_token_ids(spark, corpus), "start", "n_tokens", "ids_crc32"
    ) == [
        (offset, len(token_ids) + 1, zlib.crc32(np.array([*token_ids, 1], "<u4")))
        for offset, token_ids in zip(offsets, ids_per_doc)
    ]
    expected_counts = [
        len(encode_with_reference_tokenizer(BYTE_TOKENIZER, text)) for text in texts
    ]
    actual = collect_by_doc_id(
        queries.document_token_counts(spark, corpus), "n_tokens", "over_limit"
    )
    assert actual == [(count, count > 512) for count in expected_counts]


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, corpus, tmp_path
):
    labels = dict(
        zip(
            read_column(corpus, "labels", "doc_id"),
            read_column(corpus, "labels", "quality"),
        )
    )
    scored_rows = collect_by_doc_id(
        queries.quality_scores(spark, corpus),
        "doc_id",
        "held_out",
        "predicted",
        "score",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, predicted, _ in scored_rows
        if held_out and doc_id in labels
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.95
    )

    flipped_labels = pa.table(
        {
            "doc_id": list(labels),
            "quality": [
                label ^ (doc_id in held_out_predictions)
                for doc_id, label in labels.items()
            ],
        }
    )
    data_dir = write_corpus(
        tmp_path,
        documents=pq.read_table(f"{corpus}/documents.parquet"),
        labels=flipped_labels,
    )
    assert collect_by_doc_id(queries.quality_scores(spark, data_dir), "score") == [
        row[3] for row in scored_rows
    ]


def test_held_out_languages_are_predicted(spark, corpus):
    predictions = collect_by_doc_id(
        queries.document_languages(spark, corpus), "doc_id", "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in predictions
    )
    labels = read_column(corpus, "documents", "lang")
    assert (
        np.mean(
            [
                predicted == label
                for (_, held_out, predicted), label in zip(predictions, labels)
                if held_out and label
            ]
        )
        >= 0.97
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    benchmark_items = read_column(corpus, "benchmark", "text")
    expected = [
        any(item in (text or "") for item in benchmark_items)
        for text in read_column(corpus, "documents", "text")
    ]
    assert collect_by_doc_id(
        queries.benchmark_leaks(spark, corpus), "contaminated"
    ) == expected and any(expected)


def test_every_job_runs_on_empty_tables(spark, corpus, tmp_path):
    table_names = ("documents", "labels", "benchmark", "pages")
    empty_tables = {
        name: pq.read_table(f"{corpus}/{name}.parquet")[:0] for name in table_names
    }
    data_dir = write_corpus(
        tmp_path,
        url_labels=pa.table({"url": ["x"], "verdict": ["allow"]})[:0],
        **empty_tables,
    )
    jobs = [corpus_pipeline.run, queries.url_verdicts, *DOCUMENT_JOBS]
    with ThreadPoolExecutor(4) as executor:
        assert list(executor.map(lambda job: job(spark, data_dir).collect(), jobs)) == [
            []
        ] * len(jobs)


@pytest.mark.parametrize(
    "texts",
    [[None, "", " \n"], ["a" * 300_001, "é b\n" * 100_000]],
    ids=["blank", "monotonous"],
)
def test_every_job_returns_one_row_per_document_for_extreme_texts(
    spark, corpus, tmp_path, texts
):
    other_tables = {
        name: pq.read_table(f"{corpus}/{name}.parquet")
        for name in ("labels", "benchmark")
    }
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_table(texts, languages=["en"] * len(texts)),
        **other_tables,
    )
    with ThreadPoolExecutor(4) as executor:
        doc_ids_per_job = list(
            executor.map(
                lambda job: collect_by_doc_id(job(spark, data_dir), "doc_id"),
                DOCUMENT_JOBS,
            )
        )
    assert doc_ids_per_job == [list(range(len(texts)))] * len(DOCUMENT_JOBS)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = [prose(seed, 100 + seed) for seed in range(99)] + [prose(99, 60_000)]
    benchmark_item = prose(500, 30)
    dropped_by_stage = {
        "language_id": [None, "12345", prose(0, 100, "zé")],
        "quality_rules": [junk(seed) for seed in range(200, 209)] + [prose(209, 5)],
        "near_duplicates": [clean_texts[0], apply_random_edits(clean_texts[1], 0, 1)],
        "decontamination": [f"{prose(300)} {benchmark_item}"],
    }
    texts = [
        *clean_texts,
        *(text for group in dropped_by_stage.values() for text in group),
    ]
    table = make_document_table(
        texts, range(10, 10 + len(texts)), ["or"] * 100 + [None] * (len(texts) - 100)
    )
    data_dir = write_corpus(
        tmp_path,
        documents=table,
        benchmark=pa.table({"item_id": [1], "text": [benchmark_item]}),
    )

    duplicates_df = make_edge_case_documents(spark, prose(400)).where("doc_id = 1")
    docs_df = duplicates_df.unionByName(
        spark.createDataFrame(table), allowMissingColumns=True
    )
    remaining_texts, dropped_by_stage["near_duplicates"] = [prose(400)] * 2 + texts, [
        *dropped_by_stage["near_duplicates"],
        prose(400),
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, data_dir))
        for text in dropped_by_stage[name]:
            del remaining_texts[
                max(
                    index
                    for index, other in enumerate(remaining_texts)
                    if other == text
                )
            ]
        assert (
            docs_df.columns == duplicates_df.columns
            and collect_by_doc_id(docs_df, "text") == remaining_texts
        )
    assert collect_by_doc_id(corpus_pipeline.run(spark, data_dir), "ids") == [
        encode_with_reference_tokenizer(WORD_TOKENIZER, text) for text in clean_texts
    ]


def test_unlabelled_corpus_raises_in_pipeline_but_warns_in_standalone_language_stage(
    spark, tmp_path, caplog
):
    table = make_document_table([prose(1), "123", None])
    data_dir = write_corpus(tmp_path, documents=table)
    with pytest.raises(ValueError, match="no document has a lang"):
        corpus_pipeline.run(spark, data_dir)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(table), data_dir
    )
    assert (
        collect_by_doc_id(filtered_df, "doc_id") == [0]
        and "none is rejected" in caplog.text
    )
