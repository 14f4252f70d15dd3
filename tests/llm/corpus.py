"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Leading and trailing \n",
    "﻿non\xa0breaking spaces\x85 and\x1f \x00controls 　 here",
    "ÉCOLE école 東京 🙂🙂 é İ ß",
    "it's  <|endoftext|>\r\n\r\n  we'LL 12345   ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row edits text_hash copies kind start family id score n_words block a.b".split()
)


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioustrnl")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(length)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_arrow_table(rows) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows = [(*row, None)[:3] for row in rows]
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(make_arrow_table(rows)).repartition(3)
    return docs.select("*", *[lit("other").alias(name) for name in CONFLICTING_COLUMNS])


def write_documents(directory, rows) -> str:
    pq.write_table(make_arrow_table(rows), directory / "documents.parquet")
    return str(directory)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
