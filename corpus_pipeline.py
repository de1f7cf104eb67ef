"""Pipeline from raw documents to training token ids: language ID, quality, deduplication, decontamination, encoding.

Each stage takes a session, the output of the previous stage, and the data directory. All stages but the last are
filters: they return a subset of the input rows unchanged, including extra columns of any name. Texts are never
truncated, and empty input produces empty output. Duplicate rows are treated identically and are not deduplicated until
the near-duplicate stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from setsearch.llm import bpe
from setsearch.llm.decontamination import drop_contaminated
from setsearch.llm.jaccard_join import drop_near_duplicates
from setsearch.llm.language_id import LanguageIdentifier
from setsearch.llm.quality_rules import LabelModel, compute_text_statistics
from setsearch.llm.queries import WORD_TOKENIZER, read_table
from setsearch.llm.tasks import limit_arrow_batch_size
from setsearch.llm.tokenizer import TokenizerFile
from setsearch.runtime import new_scratch_path

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that are null, letterless or unrecognised.

    If no language can be learned, log a warning and keep every text that contains a letter.
    """
    docs = limit_arrow_batch_size(docs)
    identifier = LanguageIdentifier.fit(docs)
    if identifier.languages:
        return identifier.drop_rejected(docs)
    logger.warning(
        "no document has both a language and a letter, so none is rejected for its language"
    )
    return docs.where(col("text").rlike(r"\p{L}"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive, or classified as low quality by the weighted rule votes."""
    return LabelModel.fit(compute_text_statistics(docs)).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id and all texts without words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        limit_arrow_batch_size(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and SHA-256 of the decoded text. A null text has no ids."""
    encoded = bpe.encode(
        limit_arrow_batch_size(docs),
        TokenizerFile.load(spark, WORD_TOKENIZER),
        decoded=True,
    )
    n_tokens = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return encoded.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), digest.alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared scratch directory.

    Raises ValueError if there are documents but none has a ``lang``, since languages would then go unchecked.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    if docs.dropna(subset="lang").isEmpty() and not docs.isEmpty():
        raise ValueError("no document has a lang to learn languages from")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
