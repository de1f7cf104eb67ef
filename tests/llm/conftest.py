import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_table,
    write_corpus,
)
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    """Write the smallest sample corpus with the edge-case texts appended to its documents, and return its path."""
    table_names = ("documents", "labels", "benchmark", "pages")
    tables = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        for name in table_names
    }
    edge_case_table = make_document_table(
        EDGE_CASE_TEXTS, range(1_000, 1_000 + len(EDGE_CASE_TEXTS))
    )
    tables["documents"] = pa.concat_tables(
        [tables["documents"].cast(DOCUMENT_SCHEMA), edge_case_table]
    )
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
