"""Deduplicate computation across requesters that have identical inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    struct,
    xxhash64,
)

from setsearch.runtime import join_summary, materialize, spread

REQUESTERS_PER_SALT = 200


def compute_once_per_distinct_input(
    requesters: DataFrame,
    key_column: str,
    input_columns: Sequence[str],
    compute_fn: Callable[[DataFrame], DataFrame],
    askers_per_salt: int = REQUESTERS_PER_SALT,
) -> DataFrame:
    """Return ``compute_fn(requesters)``, evaluated for only one requester per distinct value of ``input_columns``.

    ``key_column`` identifies a requester in both the input and the result. Null inputs compare as equal. The join that
    fans results out to the other requesters is salted in proportion to their number, so that no single task has to
    replicate the result of a hot key for all of them.
    """
    requests = requesters.withColumn("_question", struct(*input_columns))
    salt_count = ceil(count("*") / askers_per_salt)
    input_groups = requests.groupBy("_question").agg(
        F.min(key_column).alias("_proxy"), salt_count.alias("_salts")
    )
    salt = pmod(xxhash64(key_column), "_salts")
    requests = materialize(
        join_summary(requests, input_groups, ["_question"]).withColumn("_salt", salt)
    )

    results = compute_fn(
        requests.where(col(key_column) == col("_proxy")).select(*requesters.columns)
    )
    # Salt only if there is a hot key. Otherwise shuffle just the requesters, so the results keep their partitioning.
    is_salted = not requests.where("_salts > 1").isEmpty()
    join_keys = ["_proxy", "_salt"] if is_salted else ["_proxy"]
    recipients = (
        spread(requests, *join_keys)
        .groupBy(*join_keys)
        .agg(collect_list(key_column).alias("_recipients"))
    )
    keyed_results = results.withColumnRenamed(key_column, "_proxy")
    if is_salted:
        keyed_results = keyed_results.join(
            recipients.select(*join_keys).hint("shuffle_hash"), "_proxy"
        )
    results_with_recipients = keyed_results.join(
        recipients.hint("shuffle_hash"), join_keys
    )
    return results_with_recipients.withColumn(
        key_column, explode("_recipients")
    ).select(*results.columns)
