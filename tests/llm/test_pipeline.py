"""End-to-end pipeline tests on a synthetic corpus with one defect for each stage."""

import pytest

import corpus_pipeline
from clicktide.llm import __main__ as command
from clicktide.llm import queries
from clicktide.llm.vocabulary import Vocabulary, resolve_tokenizer_file
from clicktide.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, text_of, write_documents
from tests.support import collect_sorted_rows


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    first, second, third, long_text = (
        generate_words(seed, n) for seed, n in enumerate((200, 90, 60, 9000))
    )
    rows = [
        (1, text_of(first)),
        (1, text_of(first)),
        (2, text_of(first[:190], ["edited"])),
        (3, text_of(first[:70], second)),
        (4, text_of(third, ["password=made-up-123"])),
        (5, " | ".join(generate_words(9, 80))),
        (6, text_of(long_text)),
        *enumerate(EDGE_CASE_TEXTS, 7),
    ]
    packed = corpus_pipeline.run(spark, write_documents(tmp_path, rows))

    ranks = Vocabulary.from_rank_file(resolve_tokenizer_file(queries.RANK_FILE)).ranks
    tokens_by_rank = {rank: token for token, rank in ranks.items()} | {
        queries.END_OF_DOCUMENT: b""
    }
    decoded_texts = {}
    for doc_id, _, token_ids in collect_sorted_rows(packed, "doc_id", "piece", "ids"):
        chunk = b"".join(
            tokens_by_rank[rank] for rank in memoryview(token_ids).cast("I")
        )
        decoded_texts[doc_id] = decoded_texts.get(doc_id, "") + chunk.decode()
    assert decoded_texts == {
        1: text_of(first),
        3: text_of(second),
        4: text_of(third, ["password=[SECRET]"]),
        6: text_of(long_text),
    }


def test_fully_filtered_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [(1, None)])).isEmpty()


def test_cli_writes_selected_query(spark, tmp_path, output):
    data_dir = write_documents(tmp_path, [(1, None), (2, "")])
    args = command.parse_args(
        ["token_round_trips", "--tables", data_dir, "--output", output]
    )
    assert collect_sorted_rows(command.run(spark, args), "doc_id", "n_tokens") == [
        (1, 0),
        (2, 0),
    ]
    assert len(command.QUERIES) == 10


@pytest.mark.parametrize("name", ["secret_redaction", "sequence_packing"])
def test_joining_few_edits_or_positions_does_not_shuffle_corpus(
    spark, tmp_path, capsys, name
):
    # The password is a fake test value.
    rows = [
        (1, text_of(generate_words(1, 60), ["password=made-up-123"])),
        (2, text_of(generate_words(2, 60))),
    ]
    data_dir = write_documents(tmp_path, rows)
    stage = dict(corpus_pipeline.STAGES)[name]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        stage(spark, queries.read_table(spark, data_dir), data_dir).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
