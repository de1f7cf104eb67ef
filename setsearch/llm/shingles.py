"""Build globally ordered sets of word n-grams (shingles) in a compact form that preserves exact overlaps.

N-grams that occur in exactly the same documents are interchangeable, so they are merged into one *run*, weighted by
their count. Runs are ordered by exact document frequency, rarest first. N-grams unique to one document only count
toward its set size. A document that shares a passage with others is therefore reduced to a few integers.

Each task first groups its n-grams by *holder*: the group of local documents that contain the n-gram. Even an n-gram
found in a third of all documents is shuffled only once per input slice, and each costs little more than its 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from setsearch.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    hash_windows,
)
from setsearch.llm.pieces import split_words
from setsearch.llm.tasks import (
    SLICE_BYTES,
    Batches,
    sort_deterministically,
    map_batches,
    slice_batches,
    select_texts,
    written,
)
from setsearch.runtime import get_task_count

# Bytes of input text per hash bucket. Each bucket's n-grams are counted by one task.
BUCKET_BYTES = 8 << 20

# Set rows share a table with posting rows, and later with run rows.
_SET_SCHEMA = "set_id long, doc_id long, digest long, size long, holders array<long>"
_PACKED_INT_FIELDS = ("holder_steps", "holder_sizes", "lengths")
_POSTINGS_SCHEMA = ", ".join(
    [
        "shingles binary",
        *(f"{name} binary, large_{name} binary" for name in _PACKED_INT_FIELDS),
    ]
)
_RUN_SCHEMA = "holder long, frequency long, run_id long, weight long"
# Posting integers are packed into one byte each. This sentinel means the value is in the matching large_* column.
_OVERFLOW_MARKER = 255


def build_shingle_sets(
    docs: DataFrame, width: int, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, shingle set ``size`` and globally ordered ``runs``.

    Each run has a frequency, a run_id and a weight. Words are split on ASCII whitespace, and only A-Z are lowercased.
    A text with fewer than ``width`` words yields a single n-gram of all its words; a text with no words yields none.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(get_task_count(docs.sparkSession), total_bytes // BUCKET_BYTES)

    def index_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 36
        for batch in slice_batches(batches, limit=slice_bytes):
            sets, postings, next_id = _index_batch(batch, width, num_buckets, next_id)
            yield from pa.concat_tables(
                [sets, postings], promote_options="default"
            ).to_batches()

    hashed = sort_deterministically(texts).withColumn("digest", text_digest())
    indexed = map_batches(
        hashed, index_partition, f"bucket int, {_SET_SCHEMA}, {_POSTINGS_SCHEMA}"
    )
    counted = written(
        map_batches(
            indexed.repartitionById(num_buckets, "bucket"),
            _count_runs,
            f"{_SET_SCHEMA}, {_RUN_SCHEMA}",
        )
    )

    runs = (
        counted.where(col("holder").isNotNull())
        .groupBy("holder", "frequency", "run_id")
        .agg(F.sum("weight").alias("weight"))
        .select("holder", struct("frequency", "run_id", "weight").alias("run"))
    )
    sets = counted.where(col("set_id").isNotNull())
    return (
        sets.select(
            "set_id", "doc_id", "digest", "size", explode("holders").alias("holder")
        )
        .join(runs, "holder", "left")
        .groupBy("set_id", "doc_id", "digest", "size")
        .agg(sort_array(collect_list("run")).alias("runs"))
        .drop("set_id")
    )


def text_digest() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, row index) pairs in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    rows = owners(counts)
    shingles = hash_windows(
        words.hashes()[words.codes],
        concat_ranges(words.offsets[:-1], counts),
        widths[rows],
    )
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    first_indices = run_offsets(shingles, rows)[:-1]
    return shingles[first_indices], rows[first_indices]


def _index_batch(
    batch: pa.RecordBatch, width: int, num_buckets: int, first_id: int
) -> tuple[pa.Table, pa.Table, int]:
    """Return a batch's set rows, one posting row per bucket, and the next unused holder id.

    Single-document holders are numbered first, so a set's id is also the id of the holder containing only that document.
    """
    shingles, rows = _distinct_shingles(batch["text"], width)
    offsets = run_offsets(shingles)
    starts = offsets[:-1]
    frequencies = np.diff(offsets)
    shingle_holders = rows[starts]
    shared = np.flatnonzero(frequencies > 1)
    signatures = np.add.reduceat(splitmix64(rows), starts)[shared]
    _, representatives, groups = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    shingle_holders[shared] = len(batch) + groups
    representatives = shared[representatives]

    singletons = np.arange(len(batch))
    holder_sizes = np.concatenate(
        [np.ones_like(singletons), frequencies[representatives]]
    )
    members = np.concatenate(
        [
            singletons,
            rows[concat_ranges(starts[representatives], frequencies[representatives])],
        ]
    )
    holders = first_id + owners(holder_sizes)[np.argsort(members, kind="stable")]
    sets = {
        "bucket": (splitmix64(first_id + singletons) % np.uint64(num_buckets)).astype(
            np.int32
        ),
        "set_id": first_id + singletons,
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "size": np.bincount(rows, minlength=len(batch)),
        "holders": to_list_array(lengths_to_offsets(np.bincount(members)), holders),
    }
    postings = _encode_postings(
        shingles[starts], shingle_holders, holder_sizes, num_buckets, first_id
    )
    return pa.table(sets), postings, first_id + len(holder_sizes)


def _encode_postings(
    shingles: np.ndarray,
    holders: np.ndarray,
    sizes: np.ndarray,
    num_buckets: int,
    first_id: int,
) -> pa.Table:
    """Encode one row per bucket: its n-grams grouped by holder, plus each holder's id, size and n-gram count.

    Holders are repeated more often as the bucket count grows, so each entry is packed into about three bytes, with
    holder ids delta-encoded within the row.
    """
    bucket_ids = (shingles % np.uint64(num_buckets)).astype(np.int64)
    order = np.argsort(bucket_ids * len(sizes) + holders)
    shingles = shingles[order]
    holders = holders[order]
    bucket_ids = bucket_ids[order]
    bucket_offsets = run_offsets(bucket_ids)
    holder_offsets = run_offsets(bucket_ids, holders)
    entry_holders = holders[holder_offsets[:-1]]
    offsets = np.searchsorted(holder_offsets, bucket_offsets)
    deltas = np.diff(entry_holders, prepend=0)
    deltas[offsets[:-1]] = first_id + entry_holders[offsets[:-1]]
    columns = {
        "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
        "shingles": to_binary_array(bucket_offsets, shingles),
    }
    for name, values in zip(
        _PACKED_INT_FIELDS, (deltas, sizes[entry_holders], np.diff(holder_offsets))
    ):
        overflow = np.flatnonzero(values >= _OVERFLOW_MARKER)
        columns[name] = to_binary_array(
            offsets, np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8)
        )
        columns[f"large_{name}"] = to_binary_array(
            np.searchsorted(overflow, offsets), values[overflow].astype(np.int64)
        )
    return pa.table(columns)


def _decode_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Decode a batch of postings into holder ids, holder sizes, n-gram counts and n-gram hashes."""
    decoded = []
    for name in _PACKED_INT_FIELDS:
        offsets, packed = from_binary_array(batch[name], np.uint8)
        decoded.append(packed.astype(np.int64))
        decoded[-1][packed == _OVERFLOW_MARKER] = from_binary_array(
            batch[f"large_{name}"], np.int64
        )[1]
    deltas, sizes, lengths = decoded
    # The prefix sums may overflow and wrap around, but their differences remain correct.
    prefix_sums = np.concatenate([[0], np.cumsum(deltas)])
    ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return ids, sizes, lengths, from_binary_array(batch["shingles"], np.uint64)[1]


def _count_runs(batches: Batches) -> Batches:
    """Aggregate one bucket's postings into a weight per (holder, run), passing set rows through unchanged."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    sets = table.select(["set_id", "doc_id", "digest", "size", "holders"]).filter(
        pc.is_valid(table["set_id"])
    )
    holder_ids, holder_sizes, lengths, shingles = map(
        np.concatenate, zip(*map(_decode_postings, batches))
    )
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    entry_indices = owners(lengths)[order]
    frequencies = np.add.reduceat(
        holder_sizes[entry_indices], offsets[:-1], dtype=np.int64
    )
    is_shared = frequencies > 1
    counts = np.diff(offsets)[is_shared]
    holders = holder_ids[entry_indices[concat_ranges(offsets[:-1][is_shared], counts)]]

    run_ids = np.repeat(
        np.add.reduceat(splitmix64(holders), lengths_to_offsets(counts)[:-1]).view(
            np.int64
        ),
        counts,
    )
    order = np.lexsort((holders, run_ids))
    offsets = run_offsets(holders[order], run_ids[order])
    first_indices = order[offsets[:-1]]
    runs = {
        "holder": holders[first_indices],
        "frequency": np.repeat(frequencies[is_shared], counts)[first_indices],
        "run_id": run_ids[first_indices],
        "weight": np.diff(offsets),
    }
    yield from pa.concat_tables(
        [sets, pa.table(runs)], promote_options="default"
    ).to_batches()
