"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and, optionally, ``url_labels`` (url, verdict).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, log1p, sha2, size, when

from setsearch.llm import bpe
from setsearch.llm.alignment import write_alignment
from setsearch.llm.decontamination import find_leaks
from setsearch.llm.jaccard_join import JaccardJoin
from setsearch.llm.language_id import LanguageIdentifier
from setsearch.llm.merkle import write_manifest
from setsearch.llm.mixing import SourceMix
from setsearch.llm.quality_classifier import FeatureExtractor, QualityClassifier
from setsearch.llm.quality_rules import LabelModel, compute_text_statistics
from setsearch.llm.spelling import EncoderFile
from setsearch.llm.token_counts import count_tokens
from setsearch.llm.token_store import write_token_store
from setsearch.llm.tokenizer import TokenizerFile
from setsearch.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from setsearch.llm.url_labels import build_seed_labels
from setsearch.runtime import materialize, new_scratch_path
from setsearch.sources.files import exists

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 1
CONTEXT_LIMIT = 512

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. One third are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored_df = QualityClassifier.fit(
        docs, train_labels_df, FeatureExtractor(numbers=["n_chars"])
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One fifth are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = LanguageIdentifier.fit(docs.where(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizer builds."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(spark, WORD_TOKENIZER)
    return bpe.encode(docs, tokenizer, decoded=True, packed=True).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a Huffman-coded token store, then read back each document and return its checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(spark, WORD_TOKENIZER)
    store = write_token_store(
        docs, tokenizer, out_dir or new_scratch_path(spark), END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL. The model trains on ``url_labels`` if present, otherwise on the seed labels."""
    has_labels = exists(spark, f"{data_dir}/url_labels.parquet")
    labels_df = (
        read_table(spark, data_dir, "url_labels")
        if has_labels
        else build_seed_labels(spark)
    )
    return UrlFilter.fit(labels_df).judge(
        read_table(spark, data_dir, "pages"), URL_RULES
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(spark, BYTE_TOKENIZER),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the top match's scores."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    num_leaks = size("leaks").cast("long")
    top_match = get("leaks", 0)
    match_cols = (
        top_match[name].alias(name)
        for name in ("item_id", "score", "question_overlap", "answer_overlap")
    )
    return leaks_df.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        *match_cols,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and classify every document by quality rule votes, weighted by estimated rule accuracy."""
    stats_df = materialize(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified_df = LabelModel.fit(stats_df).judge(stats_df)
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "posterior", "objections"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus, with source weights cycling 1, 2, 3, 1, ... in name order.

    Each document is included at most three times. Sampling for a source's final partial epoch slightly favours longer
    documents over fragments.
    """
    weight = (col("source_no") - 1) % 3 + 1
    preference = log1p("size")
    return SourceMix(
        read_table(spark, data_dir, "documents"),
        weight,
        max_copies=3,
        preference=preference,
    ).plan()


def manifest_proofs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of the corpus and return an inclusion proof for every document."""
    return write_manifest(
        read_table(spark, data_dir, "documents"), out_dir or new_scratch_path(spark)
    ).proofs()


def token_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its alignment links are in the corpus."""
    encoders = (
        EncoderFile.load(spark, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    alignment = write_alignment(
        read_table(spark, data_dir, "documents"),
        *encoders,
        out_dir or new_scratch_path(spark),
    )
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    digests_df = alignment.groups().select("row_key", digest.alias("groups_sha256"))
    return alignment.link_statistics().join(digests_df, "row_key").drop("row_key")


def _in_fold(fold_index: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold_index)
