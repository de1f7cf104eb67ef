from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from setsearch.llm.tasks import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_batches,
    written,
)
from tests.support import session_settings


def test_batch_size_limit_applies_only_to_derived_dataframes(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    def collect_batch_stats(df):
        return (
            map_batches(df, get_batch_sizes, "rows long, bytes long")
            .agg(F.sum("rows"), F.max("bytes"))
            .first()
        )

    texts_df = spark.range(3000, numPartitions=1).select(
        rpad(col("id").cast("string"), 4000, "x").alias("text")
    )
    row_count, max_batch_bytes = collect_batch_stats(
        limit_arrow_batch_size(texts_df).where("text IS NOT NULL")
    )
    assert (
        row_count == 3000
        and max_batch_bytes <= SLICE_BYTES < collect_batch_stats(texts_df)[1]
    )
    assert SparkSession.active().conf.getAll == spark.conf.getAll


def test_batch_size_limit_preserves_rows_plan_and_other_settings(spark):
    df = spark.range(4).selectExpr(
        "id", "id", "map(id, array(NULL, 'a')) AS `odd.name`", "NULL AS nothing"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        limited_df = limit_arrow_batch_size(df)
    assert limited_df.dtypes == df.dtypes and limited_df.collect() == df.collect()
    assert limited_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "13"
    assert "Union" not in limited_df._jdf.queryExecution().optimizedPlan().toString()


def test_batch_size_limit_skips_spark_core_configs_set_at_runtime(spark):
    session = spark.newSession()
    with session_settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.executor.memory", "3g")
    session.conf.set("fs.example.endpoint", "store.example")
    with pytest.raises(AnalysisException):
        spark.newSession().conf.set("spark.executor.memory", "3g")
    limited_df = limit_arrow_batch_size(session.range(3))
    assert (
        limited_df.count() == 3
        and limited_df.sparkSession.conf.get("fs.example.endpoint") == "store.example"
    )


def test_concurrent_writes_do_not_modify_caller_session_config(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(4) as executor:
        futures = [executor.submit(written, spark.range(count)) for count in range(8)]
        while not all(future.done() for future in futures):
            assert spark.conf.getAll == original_conf
    assert [future.result().count() for future in futures] == list(
        range(8)
    ) and spark.conf.getAll == original_conf
