"""Corpus-wide n-gram counts: explode, partition by hash, count, and join the counts back.

A corpus has several n-grams per word, so one Spark row per n-gram would make the shuffles many
times larger than the text. These tables are therefore nested. A *block* is a few megabytes of
documents, a *shard* is a range of hashes, and each row stores all entries for one (block, shard)
pair as arrays:

    blocks     block, documents
    exploded   block, shard, grams[], counts[]     one entry per distinct n-gram of the block
    counts            shard, grams[], counts[]     summed over all blocks
    joined     block, shard,          counts[]     the corpus count of each exploded entry

Blocks and shards grow in number with the corpus, not in size. Even a very frequent n-gram has at
most one entry per block, which limits skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.grams import Ngrams, WordHashes, mark_run_starts
from clicktide.llm.tasks import (
    BATCH_BYTES,
    Batches,
    flatten_list_array,
    to_list_array,
    map_batches,
)
from clicktide.session import get_shuffle_partitions
from clicktide.storage import ScratchSpace

NgramExtractor = Callable[[WordHashes], Ngrams]

_BLOCK_SCHEMA = "block long, size long, documents binary"
# Blocks are large and already compressed. Small row groups keep readers from loading many at once.
_BLOCK_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents stored in blocks, with a shard count scaled to their total size."""

    table: DataFrame
    shards: int

    @classmethod
    def store(cls, texts_df: DataFrame, scratch: ScratchSpace) -> DocumentBlocks:
        """Materialize all columns as blocks, so that retried tasks read identical data."""
        serialized_df = map_batches(texts_df, _serialize_blocks, _BLOCK_SCHEMA)
        blocks_df = scratch.store(serialized_df, "blocks", _BLOCK_PARQUET_OPTIONS)
        total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
        return cls(
            blocks_df,
            max(
                total_bytes // BATCH_BYTES,
                get_shuffle_partitions(texts_df.sparkSession),
            ),
        )

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's ID and documents."""

        def apply_to_batches(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["documents"]
                ):
                    yield func(block_id, _deserialize_block(payload))

        return map_batches(self.table, apply_to_batches, schema)

    def explode(self, extract_ngrams: NgramExtractor) -> DataFrame:
        """Build the ``exploded`` table of per-block n-gram counts, grouped by shard."""
        shards = self.shards

        def explode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["documents"]
                ):
                    hashes = extract_ngrams(
                        WordHashes.of(_deserialize_block(payload)["text"])
                    ).hashes
                    grams, counts = np.unique(hashes, return_counts=True)
                    shard_ids = hash_to_shard(grams, shards)
                    starts = np.flatnonzero(mark_run_starts(shard_ids))
                    bounds = np.append(starts, len(grams))
                    yield pa.record_batch(
                        {
                            "block": np.full(len(starts), block_id),
                            "shard": shard_ids[starts],
                            "grams": to_list_array(bounds, grams),
                            "counts": to_list_array(bounds, counts.astype(np.int32)),
                        }
                    )

        schema = "block long, shard long, grams array<long>, counts array<int>"
        return map_batches(self.table, explode_batches, schema)

    def with_counts(
        self,
        joined: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and its rows of the ``joined`` table."""

        def apply_to_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            return func(_deserialize_block(block["documents"][0]), counts)

        cogrouped = self.table.groupBy("block").cogroup(joined.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)

    def revise(
        self,
        joined: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
        scratch: ScratchSpace,
    ) -> DocumentBlocks:
        """Like :meth:`with_counts`, but store each result as a new block with the same ID."""

        def apply_to_block(block: pa.Table, joined_rows: pa.Table) -> pa.Table:
            transformed = func(_deserialize_block(block["documents"][0]), joined_rows)
            return pa.table(_serialize_block(block["block"][0].as_py(), transformed))

        cogrouped = self.table.groupBy("block").cogroup(joined.groupBy("block"))
        blocks_df = scratch.store(
            cogrouped.applyInArrow(apply_to_block, _BLOCK_SCHEMA),
            "blocks",
            _BLOCK_PARQUET_OPTIONS,
        )
        return DocumentBlocks(blocks_df, self.shards)


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> 32) + 2**31) * shards >> 32


def build_count_table(exploded_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Build the ``counts`` table, keeping n-grams that occur at least ``min_count`` times."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        grams = _flatten_to_numpy(shard["grams"])
        order = np.argsort(grams)
        starts = np.flatnonzero(mark_run_starts(grams[order]))
        totals = np.add.reduceat(
            _flatten_to_numpy(shard["counts"])[order], starts, dtype=np.int64
        )
        is_frequent = totals >= min_count
        bounds = [0, is_frequent.sum()]
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "grams": to_list_array(bounds, grams[order[starts[is_frequent]]]),
                "counts": to_list_array(bounds, totals[is_frequent]),
            }
        )

    schema = "shard long, grams array<long>, counts array<long>"
    return exploded_df.groupBy("shard").applyInArrow(sum_counts, schema)


def join_counts(exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Build the ``joined`` table with a left join per shard; unmatched n-grams get a count of 0."""

    def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        bounds, grams = flatten_list_array(left["grams"])
        grams = grams.to_numpy()
        keys = _flatten_to_numpy(right["grams"])
        indices = np.searchsorted(keys, grams)
        counts = np.append(_flatten_to_numpy(right["counts"]), 0)[indices] * (
            np.append(keys, 0)[indices] == grams
        )
        return left.select(["block", "shard"]).append_column(
            "counts", to_list_array(bounds, counts)
        )

    cogrouped = exploded_df.groupBy("shard").cogroup(counts_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        join_shard, "block long, shard long, counts array<long>"
    )


def join_repeated_counts(exploded_df: DataFrame) -> DataFrame:
    """Join n-grams to their own corpus counts.

    Most n-grams occur only once; these are omitted from the count table and get a count of 0.
    """
    return join_counts(exploded_df, build_count_table(exploded_df, min_count=2))


def corpus_counts(grams: Ngrams, joined: pa.Table) -> np.ndarray:
    """Look up the corpus count of each n-gram occurrence in its block's ``joined`` rows."""
    return _flatten_counts(joined)[np.unique(grams.hashes, return_inverse=True)[1]]


def counts_elsewhere(grams: Ngrams, joined: pa.Table) -> np.ndarray:
    """Like :func:`corpus_counts`, but exclude occurrences in the same document."""
    gram_ids = np.unique(grams.hashes, return_inverse=True)[1]
    counts = _flatten_counts(joined)[gram_ids]
    repeated = np.flatnonzero(counts)
    gram_doc_keys = gram_ids[repeated] << 32 | grams.rows[repeated]
    _, inverse, same_doc_counts = np.unique(
        gram_doc_keys, return_inverse=True, return_counts=True
    )
    counts[repeated] -= same_doc_counts[inverse]
    return counts


def _flatten_counts(joined: pa.Table) -> np.ndarray:
    return _flatten_to_numpy(joined.sort_by("shard")["counts"])


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(column)[1].to_numpy()


def _serialize_blocks(batches: Batches) -> Batches:
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        yield _serialize_block(block_id, batch)


def _serialize_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    payload = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"block": [block_id], "size": [batch.nbytes], "documents": [payload]}
    )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
