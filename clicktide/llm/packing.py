"""Pack tokenized documents into fixed-length sequences with bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Each chunk longer than half a sequence starts its own sequence. The remaining
chunks are assigned in rounds:

1. Pending chunks and gaps (the free space in open sequences) are range-partitioned and sorted
   together by descending size.
2. A scan in that order matches each chunk to the smallest available gap that fits it. This is
   bracket matching, with gaps as opening brackets and chunks as closing ones, so each partition
   can be scanned independently given the cumulative depth of the preceding partitions.
3. Chunks competing for the same gap have different depths according to their rank, so the first
   gets that gap and each later one gets the next enclosing gap. A gap with room for several of the
   largest chunks that fit it opens one bracket for each.
4. Each gap shrinks by the size of its assigned chunks, and unassigned chunks go to the next round.

The number of rounds is logarithmic in the sequence length and independent of corpus size. The
rounds shuffle lengths rather than tokens, and only per-length and per-partition counts are
collected to the driver.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from clicktide.llm.documents import large_literal, select_valid_text
from clicktide.llm.grams import concat_ranges
from clicktide.llm.splitting import SPLIT_PATTERN, split_words
from clicktide.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    map_batches,
)
from clicktide.llm.vocabulary import Vocabulary
from clicktide.operators.skew import broadcast_if_small
from clicktide.storage import ScratchSpace, materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_CACHE_SIZE = 500_000


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Each output row has ``doc_id``, the zero-based chunk index ``piece``, the ``start`` token offset
    in the document, ``length``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    Every chunk except a document's first is full. Strings that look like special tokens are encoded
    as ordinary text, and null or empty text yields only ``end_id``. Rows are chunked independently,
    including duplicates and rows with a null ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    return map_batches(
        select_valid_text(docs),
        partial(_cut, vocabulary, capacity, end_id),
        _CHUNK_SCHEMA,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``chunks`` must have a ``length`` between 1 and ``capacity``; other columns are passed through.
    Sequence ids are unique but not consecutive. Chunks of equal length are interchangeable, so
    the number of sequences does not depend on how the input is partitioned.
    """
    spark = chunks.sparkSession
    row = struct("*").alias("row")
    indexed = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id(), row
    )
    # Materialize immediately so that task retries cannot change the generated ids.
    indexed = materialize(indexed.toDF("id", "row"), "pieces")
    chunk_sizes = indexed.select("id", col("row.length").cast("long").alias("size"))

    starts_sequence = 2 * col("size") > capacity
    size = when(starts_sequence, capacity - col("size")).otherwise(col("size"))
    is_valid = col("size").between(1, capacity)
    validated_size = when(is_valid, size).otherwise(
        raise_error(lit(f"lengths must be 1 to {capacity}"))
    )
    state = chunk_sizes.select(
        starts_sequence.alias("is_gap"), "id", validated_size.alias("size")
    )

    with ScratchSpace() as scratch:
        assignment_dfs = [
            spark.createDataFrame([], "id long, sequence_id long, offset long")
        ]
        n_created = 0
        while (histogram := _Census.of(state, capacity)).waiting.any():
            n_needed = histogram.sequences_lacking()
            # A sequence started by a chunk reuses its id; new empty sequences count down from -1.
            new_gaps = spark.range(-n_created - n_needed, -n_created)
            new_gaps = new_gaps.select(lit(True), "id", lit(capacity))
            candidates = state.filter(col("size") >= histogram.shortest).union(new_gaps)
            result = _place(candidates, histogram, scratch)
            assignment_dfs.append(
                result.filter("offset is not null").select(*assignment_dfs[0].columns)
            )
            state, n_created = (
                result.filter("offset is null").select(*state.columns),
                n_created + n_needed,
            )
        assignments = materialize(reduce(DataFrame.union, assignment_dfs), "places")

    return indexed.join(broadcast_if_small(assignments), "id", "left").select(
        "row.*",
        coalesce("sequence_id", "id").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``: ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = array_join(col("parts.ids").cast("array<string>"), "").cast("binary")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending chunks and gaps, indexed by size."""

    waiting: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        return cls(*counts)

    @property
    def capacity(self) -> int:
        return len(self.gaps) - 1

    @property
    def shortest(self) -> int:
        return int(np.flatnonzero(self.waiting)[0])

    def sequences_lacking(self) -> int:
        """Return a lower bound on the new sequences needed, given optimal use of existing gaps.

        Each chunk of at least a given size needs a slot of that size. Once all pending chunks are
        short, a bound on total token count also applies; creating that many sequences earlier would
        spread the long chunks across them.
        """

        def suffix_sum(counts: np.ndarray) -> np.ndarray:
            return np.cumsum(counts[::-1])[::-1]

        sizes = np.flatnonzero(self.waiting)
        gaps_at_least = suffix_sum(self.gaps)
        slot_deficit = suffix_sum(self.waiting)[sizes] - [
            gaps_at_least[size::size].sum() for size in sizes
        ]
        lower_bounds = [0, *np.ceil(slot_deficit / (self.capacity // sizes))]
        if 5 * sizes[-1] <= self.capacity:
            excess_tokens = suffix_sum(
                (self.waiting - self.gaps) * np.arange(self.capacity + 1)
            )
            lower_bounds += [*np.ceil(excess_tokens[sizes] / self.capacity)]
        return int(max(lower_bounds))

    def brackets(self) -> list[int]:
        """Return the maximum number of chunks a gap can accept this round, indexed by gap size.

        The limit is based on the largest pending chunk that fits, so a gap never overflows. It is
        also capped by the number of fitting chunks per gap, so that a few tiny chunks do not make
        every gap open hundreds of brackets.
        """
        sizes = np.arange(self.capacity + 1)
        largest_fitting = np.maximum.accumulate(np.where(self.waiting > 0, sizes, 1))
        chunks_per_gap = -(-np.cumsum(self.waiting) // np.maximum(self.gaps, 1))
        return np.minimum(sizes // largest_fitting, chunks_per_gap).tolist()


def _place(state: DataFrame, histogram: _Census, scratch: ScratchSpace) -> DataFrame:
    """Run one round: set ``sequence_id`` and ``offset`` on assigned chunks and update gap sizes."""
    order = [desc("size"), desc("is_gap"), "id"]
    gap_slots = get(
        large_literal(histogram.brackets(), "array<int>"), col("size").cast("int")
    )
    step = when(col("is_gap"), gap_slots).otherwise(-1).alias("step")
    partitioned = state.repartitionByRange(*order).select(
        "*", spark_partition_id().alias("range"), step
    )
    partitioned = scratch.store(partitioned, "ranges")

    depth_deltas = dict(partitioned.groupBy("range").sum("step").collect())
    start_depths = accumulate(
        (depth_deltas.get(i, 0) for i in range(max(depth_deltas))), initial=0
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = get(large_literal(list(start_depths), "array<bigint>"), "range") + F.sum(
        "step"
    ).over(running_window)
    with_depth = partitioned.withColumn("depth", depth)

    # Gaps and chunks alternate within a level, so each level has at most two rows per size.
    gap_levels = sequence(col("depth") - col("step") + 1, "depth")
    levels = when(col("is_gap"), gap_levels).otherwise(array(col("depth") + 1))
    brackets = with_depth.filter("step != 0").select(
        "is_gap", "id", "size", explode(levels).alias("level")
    )
    matched_gap_id = lag("id").over(Window.partitionBy("level").orderBy(*order))
    chunks = (
        brackets.withColumn("gap", matched_gap_id).filter("not is_gap").drop("level")
    )
    gaps = partitioned.filter("is_gap").select(
        "is_gap", "id", "size", col("id").alias("gap")
    )
    result = scratch.store(
        _assign_offsets(chunks.union(gaps), histogram.capacity), "round"
    )
    scratch.release(partitioned)
    return result


def _assign_offsets(df: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets within each gap. An unmatched chunk forms its own group."""
    sequence_window = Window.partitionBy(coalesce("gap", "id"))
    preceding_window = sequence_window.orderBy(desc("size"), "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_gap, size = col("is_gap"), col("size")

    def sum_chunk_sizes(window: Window) -> Column:
        return coalesce(F.sum(when(~is_gap, size)).over(window), lit(0))

    gap_size = F.max(when(is_gap, size)).over(sequence_window)
    return df.select(
        "is_gap",
        "id",
        when(is_gap, size - sum_chunk_sizes(sequence_window))
        .otherwise(size)
        .alias("size"),
        col("gap").alias("sequence_id"),
        when(~is_gap, capacity - gap_size + sum_chunk_sizes(preceding_window)).alias(
            "offset"
        ),
    )


class _Tokenizer:
    """Batch tokenizer that caches token ids per word and only runs BPE merges on cache misses."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(vocabulary.size, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``: each text's boundaries and the flat array of all token ids."""
        offsets, words = flatten_list_array(split_words(texts))
        words = words.dictionary_encode()
        self._words, self._ids = (
            self._words[:_WORD_CACHE_SIZE],
            self._ids[:_WORD_CACHE_SIZE],
        )
        cache_hits = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())

        # Words made of a space and visible characters keep their boundaries when concatenated, so
        # they can be encoded in one call.
        is_batchable = pc.match_substring_regex(
            words.dictionary.view(pa.string()), r"^ [\pL\pN\pP]"
        )
        strategies = (is_batchable, self._merge_together), (
            pc.invert(is_batchable),
            self._merge_singly,
        )
        for mask, merge in strategies:
            misses = np.flatnonzero((cache_indices < 0) & np.asarray(mask))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.dictionary.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, merge(words.dictionary.take(misses))]
            )
        ids = self._ids.take(cache_indices).take(words.indices)
        return ids.offsets.to_numpy()[offsets], ids.values.to_numpy()

    def _merge_singly(self, words: pa.Array) -> pa.Array:
        ids = map(self._encoding.encode_ordinary, np.asarray(words.view(pa.string())))
        return pa.array(ids, self._ids.type)

    def _merge_together(self, words: pa.Array) -> pa.Array:
        ids = self._encoding.encode_to_numpy(b"".join(np.asarray(words)).decode())
        word_ends = np.cumsum(pc.binary_length(words))
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return to_list_array(np.append(0, offsets), ids)


def _cut(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Batches:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or _Tokenizer(vocabulary)
        offsets, ids = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        n_chunks = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = concat_ranges(n_chunks)
        ends = doc_lengths[row_indices] - capacity * (
            n_chunks[row_indices] - 1 - chunk_indices
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(4 * np.append(0, np.cumsum(lengths)), ids),
            }
        )
