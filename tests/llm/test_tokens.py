"""Test byte-level BPE against reference tokenizers, and packing against best-fit decreasing."""

import bisect
import hashlib
import random
import zlib
from array import array
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clicktide.llm import bpe, packing, queries
from clicktide.llm.splitting import SPLIT_PATTERN, split_words
from clicktide.llm.vocabulary import Vocabulary, resolve_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
    text_of,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoder(vocabulary: Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def count_best_fit_decreasing_bins(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(packed_df, capacity: int) -> None:
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    sequences = [
        list(zip(*rows)) for _, rows in groupby(placements, lambda row: row[0])
    ]
    for _, offsets, lengths in sequences:
        *expected, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected and total <= capacity
    assert len(sequences) <= 1.01 * count_best_fit_decreasing_bins(
        [row[2] for row in placements], capacity
    )


def test_split_words_matches_reference_regex():
    rng = random.Random(0)
    alphabet = "   '''stremvldS7.\n\0é٣€🙂𝐀\xa0\u3000\x1f"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(50_000)]
    for batch in (texts, [""], [" "]):
        expected = [
            list(map(str.encode, regex.findall(SPLIT_PATTERN, text))) for text in batch
        ]
        assert split_words(pa.array(["skipped", *batch])[1:]).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_common_rare_and_very_long_words_round_trip(spark, name):
    vocabulary = Vocabulary.from_rank_file(resolve_tokenizer_file(name))
    long_words = [
        "".join(generate_words(0, 4000)),
        "a" * 3001,
        "=" * 700 + " " * 500,
        "東京" * 300,
        "7" * 999,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        *(text_of(generate_words(seed, 300, 60)) for seed in range(3)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded = bpe.encode_documents(
        make_documents_df(spark, rows), vocabulary, common_words=40
    )
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (i, (t or "").encode(), array("I", encode(t or "")).tobytes()) for i, t in rows
    ]
    assert_same_rows(
        collect_sorted_rows(bpe.decode_documents(encoded, vocabulary)), expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, [97, None, 999, -1, 255]), (2, None), (3, [98])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = bpe.decode_documents(encoded, Vocabulary(BYTE_RANKS))
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (1, b"a\xff"),
        (2, b""),
        (3, b"b"),
    ]


def test_merges_cascade_right_to_left_across_whole_word(spark):
    # Each pair has merge priority over the one to its left, so the last byte determines all merges.
    word = bytes(range(1, 128)) + "é€🙂".encode()
    pairs = [word[pos : pos + 2] for pos in reversed(range(len(word) - 1))]
    vocabulary = Vocabulary(
        BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    ids = bpe.encode_words(F.array(lit(word[1:].decode())), vocabulary)[0]
    expected = [
        word[1],
        *(vocabulary.ranks[word[pos : pos + 2]] for pos in range(2, len(word), 2)),
    ]
    assert collect_sorted_rows(spark.range(1).select(ids)) == [(expected,)]


def test_round_trip_query_hashes_ids_and_text(spark, shop_dir):
    encode = make_tiktoken_encoder(
        Vocabulary.from_rank_file(resolve_tokenizer_file(queries.RANK_FILE))
    )
    expected = []
    for doc_id, text in sorted(load_sample_texts(shop_dir).items()):
        ids = array("I", encode(text or ""))
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trips(spark, shop_dir)) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_file("word_bpe_49k.json"))


def test_packing_query_matches_reference_chunks_and_packs_tightly(
    spark, shop_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (1023, 1024, 2047)),
        *load_sample_texts(shop_dir).values(),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(array("I", ids[start:end])),
                )
            )
    packed_df = queries.packed_pieces(
        spark, write_documents(tmp_path, enumerate(texts))
    )
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert_well_packed(packed_df, 1024)


def test_many_small_chunks_fill_remaining_capacity(spark):
    rng = random.Random(0)
    lengths = (
        [1] * 2000 + rng.choices(range(1, 9), k=500) + rng.choices(range(30, 65), k=100)
    )
    chunks_df = spark.createDataFrame(list(zip(lengths)), "length int")
    conflicting_columns_df = chunks_df.withColumns(
        {name: lit("other") for name in ("id", "row", "size", "offset")}
    )
    packed_df = packing.pack_chunks(conflicting_columns_df, 64)
    assert collect_sorted_rows(packed_df, "length", "id") == [
        (length, "other") for length in sorted(lengths)
    ]
    assert_well_packed(packed_df, 64)


def test_sequences_contain_token_ids_of_their_chunks(spark):
    docs = make_documents_df(
        spark, [(1, "abcdefghi"), (None, "xy"), (2, None), (2, None)]
    )
    chunks_df = packing.chunk_documents(
        docs, Vocabulary(BYTE_RANKS), capacity=6, end_id=ord(".")
    )
    sequences = packing.assemble_sequences(packing.pack_chunks(chunks_df, 6)).collect()
    contents = {
        row.ids.decode("utf-32-le"): (row.doc_ids, row.offsets) for row in sequences
    }
    assert contents == {
        "abcd..": ([1, 2, 2], [0, 4, 5]),
        "efghi.": ([1], [0]),
        "xy.": ([None], [0]),
    }


def test_empty_input_has_no_tokens(spark):
    docs = make_documents_df(spark, [])
    vocabulary = Vocabulary(BYTE_RANKS)
    assert bpe.encode_documents(docs, vocabulary).isEmpty()
    assert packing.pack_chunks(
        packing.chunk_documents(docs, vocabulary, 8, 0), 8
    ).isEmpty()
