"""Byte-level BPE implemented with Spark higher-order functions.

Each word is converted to an array of bytes, and ``aggregate`` applies the merges in rank order,
looking up pairs in a literal rank map. Only distinct words are merged. The most common words in the
corpus are encoded once and broadcast as a size-bounded lookup table; all other words are encoded in
place, once per document. As a result, texts and tokens are never shuffled. Arrow handles the
per-token work: splitting texts, concatenating known ids, and concatenating decoded pieces.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clicktide.llm.documents import let, large_literal, select_valid_text
from clicktide.llm.splitting import split_words
from clicktide.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    map_batches,
)
from clicktide.llm.vocabulary import Vocabulary
from clicktide.storage import ScratchSpace

# These limits cap the broadcast table at 90 MB in the worst case, or about 20 MB for real words.
MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 32

WINDOW_BYTES = 128
OVERLAP_TOKENS = 8

_ID_BITS = 24
_NO_ID = 2**_ID_BITS - 1
_NUM_RANK_BUCKETS = 32_749
_WORDS_PER_TASK = 30_000
_WORD_COUNT_FLUSH_THRESHOLD = 1_000_000
_PARTIAL_ENCODING_SCHEMA = (
    "doc_id long, runs array<array<int>>, holes array<int>, rare array<binary>"
)

PairRankLookup = Callable[[Column, Column], Column]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each row's text and return its ``doc_id`` and token ``ids``.

    Words that are already a single token skip merging. Strings that look like special tokens are
    treated as ordinary text, and null or empty text produces no ids. Rows are encoded independently,
    including duplicates and rows with a null ``doc_id``. ``common_words`` limits how many words are
    pre-encoded; it affects performance only.
    """
    text_df = select_valid_text(docs)
    with ScratchSpace() as scratch:
        ids = encode_words(array("word"), vocabulary)[0].alias("ids")
        common_table = (
            _select_common_words(text_df, common_words, scratch)
            .select("word", ids)
            .toArrow()
        )
    ranks = np.fromiter(vocabulary.ranks.values(), np.int32)
    vocab_table = pa.table(
        {
            "word": list(vocabulary.ranks),
            "ids": to_list_array(range(len(ranks) + 1), ranks),
        }
    )
    known = pa.concat_tables(
        [vocab_table, common_table.cast(vocab_table.schema)]
    ).combine_chunks()
    encode_known = partial(
        _encode_known_words, known=docs.sparkSession.sparkContext.broadcast(known)
    )

    def insert_rare_ids(rare_ids: Column) -> Column:
        def append_rare_word(run: Column, rare_index: Column) -> Column:
            return array(run, coalesce(get(rare_ids, rare_index), array()))

        return flatten(flatten(zip_with("runs", "holes", append_rare_word)))

    token_ids = let(encode_words(col("rare"), vocabulary), insert_rare_ids)
    return map_batches(text_df, encode_known, _PARTIAL_ENCODING_SCHEMA).select(
        "doc_id", token_ids.alias("ids")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes, keeping its ``doc_id``.

    ``decoded`` contains the concatenated tokens, and ``packed`` contains the ids as little-endian
    32-bit integers. Null ids are skipped, and out-of-vocabulary ids decode to empty bytes.
    """
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    pieces = pa.array(
        [token_by_rank.get(rank, b"") for rank in range(vocabulary.size + 1)]
    )
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(
        ids_df,
        partial(_decode_batches, pieces),
        "doc_id long, decoded binary, packed binary",
    )


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode each word in an array as an array of token ids, using only BPE merges."""
    if vocabulary.size > _NO_ID:
        raise ValueError(f"ids must be below {_NO_ID}")
    id_by_byte = large_literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<bigint>"
    )
    length_by_rank = {rank: len(token) for token, rank in vocabulary.ranks.items()}
    lengths = large_literal(
        [length_by_rank.get(rank, 0) for rank in range(vocabulary.size)], "array<int>"
    )

    def encode_with_ranks(buckets: Column) -> Column:
        def lookup_pair(left: Column, right: Column) -> Column:
            pair_key = shiftleft(left, _ID_BITS).bitwiseOR(right)
            rank = try_element_at(
                get(buckets, (pair_key % _NUM_RANK_BUCKETS).cast("int")), pair_key
            )
            return shiftleft(coalesce(rank, lit(_NO_ID)), _ID_BITS).bitwiseOR(left)

        def encode_word(word: Column) -> Column:
            # Latin-1 maps each byte to exactly one character.
            characters = F.split(decode(word.cast("binary"), "ISO-8859-1"), "")
            ids = transform(characters, lambda byte: get(id_by_byte, F.ascii(byte)))
            return let(
                ids,
                lambda byte_ids: _apply_merges_windowed(byte_ids, lookup_pair, lengths),
            )

        return transform(words, encode_word)

    return let(_build_rank_lookup(vocabulary), encode_with_ranks)


def _build_rank_lookup(vocabulary: Vocabulary) -> Column:
    """Build a lookup from a pair of token ids to the rank of the merged token.

    Spark map lookups are linear scans, so the pairs are hashed into an array of small maps.
    """
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_NUM_RANK_BUCKETS)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pair_key = ranks[token[:split]] << _ID_BITS | ranks[token[split:]]
                buckets[pair_key % _NUM_RANK_BUCKETS][pair_key] = rank
    return large_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _apply_merges(ids: Column, lookup_pair: PairRankLookup) -> Column:
    """Repeatedly merge the leftmost lowest-ranked adjacent pair until no mergeable pair remains.

    Each token is packed into one integer, with its id in the low bits and the rank of merging it
    with the next token in the high bits. The minimum therefore identifies the next merge, and each
    step only looks up the two pairs it creates. A leading sentinel token avoids special-casing the
    first token.
    """

    def merge_step(state: Column, _: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            merged_id = shiftright(element_at(state, pos), _ID_BITS)
            prev_id, next_id = (
                get(state, index).bitwiseAND(_NO_ID) for index in (pos - 2, pos + 1)
            )
            new_entries = array(
                lookup_pair(prev_id, merged_id), lookup_pair(merged_id, next_id)
            )
            unchanged = F.slice(state, 1, pos - 2), F.slice(
                state, pos + 2, F.size(state)
            )
            return flatten(array(unchanged[0], new_entries, unchanged[1]))

        min_entry = array_min(state)
        next_state = let(array_position(state, min_entry).cast("int"), merge_at)
        return when(min_entry < _NO_ID << _ID_BITS, next_state).otherwise(state)

    initial = zip_with(concat(array(lit(_NO_ID).cast("long")), ids), ids, lookup_pair)
    tokens = F.slice(aggregate(ids, initial, merge_step), 2, F.size(ids))
    return transform(tokens, lambda token: token.bitwiseAND(_NO_ID).cast("int"))


def _apply_merges_windowed(
    ids: Column, lookup_pair: PairRankLookup, lengths: Column
) -> Column:
    """Compute the same result as :func:`_apply_merges`, avoiding its quadratic cost on long words.

    Each window is merged together with the bytes of the last few preceding tokens. A token sequence
    is correct if re-encoding the bytes of each adjacent pair yields that same pair. This holds
    across a window boundary if the first overlapping token is reproduced. If it is not, fall back
    to merging the whole word at once.
    """

    def merge_window(state: Column, end: Column) -> Column:
        def update_state(merged: Column) -> Column:
            num_finalized = greatest(F.size(merged) - OVERLAP_TOKENS, lit(0))
            covers_word_start = overlap_bytes == end - WINDOW_BYTES
            is_boundary_valid = covers_word_start | (merged[0] == get(state["open"], 0))
            return struct(
                concat(state["done"], array(F.slice(merged, 1, num_finalized))).alias(
                    "done"
                ),
                F.slice(merged, num_finalized + 1, OVERLAP_TOKENS).alias("open"),
                (state["sound"] & is_boundary_valid).alias("sound"),
            )

        overlap_bytes = aggregate(
            state["open"], lit(0), lambda acc, token: acc + get(lengths, token)
        )
        window = F.slice(
            ids, end - WINDOW_BYTES - overlap_bytes + 1, WINDOW_BYTES + overlap_bytes
        )
        return let(
            let(window, lambda window_ids: _apply_merges(window_ids, lookup_pair)),
            update_state,
        )

    def finish(state: Column) -> Column:
        return when(state["sound"], concat(flatten(state["done"]), state["open"]))

    initial = struct(array(), array(), lit(True))
    initial = initial.cast(
        "struct<done: array<array<int>>, open: array<int>, sound: boolean>"
    )
    window_ends = sequence(
        lit(WINDOW_BYTES), F.size(ids) + WINDOW_BYTES - 1, lit(WINDOW_BYTES)
    )
    windowed = when(
        F.size(ids) > WINDOW_BYTES,
        aggregate(window_ends, initial, merge_window, finish),
    )
    return coalesce(windowed, _apply_merges(ids, lookup_pair))


def _select_common_words(
    text_df: DataFrame, limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, without a global sort."""
    counts_df = map_batches(
        text_df.select("text"), _count_words, "word binary, count long"
    )
    level = floor(8 * log2(F.sum("count"))).alias("level")
    short_words_df = counts_df.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    words_df = scratch.store(short_words_df.groupBy("word").agg(level), "words")
    histogram = sorted(words_df.groupBy("level").count().collect(), reverse=True)
    totals = [
        total for total in accumulate(size for _, size in histogram) if total <= limit
    ]
    common_df = words_df.filter(
        col("level").isin([level for level, _ in histogram[: len(totals)]])
    )
    return common_df.select("word").repartition(
        max(totals, default=0) // _WORDS_PER_TASK + 1
    )


def _count_words(batches: Batches) -> Batches:
    def sum_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
            "values", False
        )
        return (
            groups.aggregate([("counts", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    partial_counts = []
    for batch in batches:
        partial_counts.append(split_words(batch["text"]).flatten().value_counts())
        if sum(map(len, partial_counts)) > _WORD_COUNT_FLUSH_THRESHOLD:
            yield from sum_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from sum_counts(partial_counts)


def _encode_known_words(batches: Batches, known: Broadcast) -> Batches:
    """Partially encode each text using the broadcast lookup table.

    ``runs`` holds the runs of known ids, ``rare`` holds the text's distinct unknown words, and
    ``holes`` holds the index into ``rare`` of the word between each pair of consecutive runs.
    """
    known_words, known_ids = (column.chunk(0) for column in known.value.columns)
    for batch in batches:
        offsets, words = flatten_list_array(split_words(batch["text"]))
        lookup_indices = pc.index_in(words, known_words)
        ids = known_ids.take(lookup_indices)
        misses = np.flatnonzero(lookup_indices.is_null())
        miss_offsets = np.searchsorted(misses, offsets)

        miss_rows = np.repeat(np.arange(len(batch)), np.diff(miss_offsets))
        row_word_keys = (
            miss_rows << 32 | words.take(misses).dictionary_encode().indices.to_numpy()
        )
        _, first_indices, inverse = np.unique(
            row_word_keys, return_index=True, return_inverse=True
        )
        rare_offsets = np.searchsorted(
            miss_rows[first_indices], np.arange(len(offsets))
        )

        runs = to_list_array(
            ids.offsets.to_numpy()[np.sort(np.append(offsets, misses))], ids.values
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": to_list_array(miss_offsets + np.arange(len(offsets)), runs),
                "holes": to_list_array(
                    miss_offsets, (inverse - rare_offsets[miss_rows]).astype(np.int32)
                ),
                "rare": to_list_array(rare_offsets, words.take(misses[first_indices])),
            }
        )


def _decode_batches(pieces: pa.Array, batches: Batches) -> Batches:
    for batch in batches:
        offsets, ids = flatten_list_array(batch["ids"].fill_null([]))
        offsets = offsets - np.searchsorted(np.flatnonzero(ids.is_null()), offsets)
        ids = ids.drop_null().to_numpy().view(np.uint32)
        # The selected pieces are contiguous in one buffer, so each text is a slice of that buffer.
        tokens = pieces.take(np.minimum(ids, len(pieces) - 1))
        byte_offsets = np.frombuffer(tokens.buffers()[1], np.int32)
        decoded = to_binary_array(byte_offsets[offsets], tokens.buffers()[2])
        packed = to_binary_array(4 * offsets, ids)
        yield pa.record_batch(
            [batch["doc_id"], decoded, packed], ["doc_id", "decoded", "packed"]
        )
