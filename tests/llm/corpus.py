"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Edge cases: no words, unusual whitespace, case folding and accent normalization, special tokens, non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "123 456 ... !!!",
    "one",
    "It's  they'LL we'd !'s ''s\n\nNext\n line \nend  ",
    "no break em line\x85next\x1cfile 　 wide  ",
    "İSTANBUL ΟΔΟΣ Straße ǅ ÀÉÿµ×÷ª é ́x ạ̇ 한",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>\n<|endoftext|><|endoftext|",
    "東京は晴れです。ภาษาไทย 👩‍👩‍👧 ٣٤٥ \U000f0000\U000f0001 nul\x00byte",
]

SYLLABLES = {
    "ka": "ka ki ku ta to mi mo na shi ra".split(),
    "or": "or en th ing st and er ou ly wh".split(),
    "zé": "zé eau qu oi ç vi ment è aux je".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def prose(seed: int, words: int = 80, language: str = "or") -> str:
    """Generate sentences of random pseudo-words, in which repeated word 5-grams are very unlikely."""
    rng = random.Random(seed)
    sampled_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in sampled_words
    ).rstrip()


def junk(seed: int, words: int = 80) -> str:
    """Generate low-quality text with hash symbols, table separators or uppercase repetition, depending on the seed."""
    clean_words = prose(seed, words).split()
    return [
        "### ".join(clean_words),
        " | ".join(clean_words),
        "!! ".join(clean_words[:8] * 10).upper(),
    ][seed % 3]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_document_table(
    texts: list, ids: list | None = None, languages: list | None = None
) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    languages = languages or [None] * len(texts)
    lengths = [text and len(text) or None for text in texts]
    return pa.table(
        [list(ids), texts, languages, [None] * len(texts), lengths], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    languages: list | None = None,
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, ids, languages))


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Build documents with a duplicate row, a null ID, a null text and columns that collide with operator columns."""
    colliding_columns = "row row_key ids leaks score size runs n_words n_tokens kept rejected words model label group".split()
    docs_df = documents(spark, [text, text, text, None], [1, 1, None, 2])
    return docs_df.withColumns(
        {name: lit("clash") for name in [*colliding_columns, "dotted.name"]}
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, nulls first. Return tuples, or scalars for a single column."""
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(statement))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
