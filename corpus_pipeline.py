"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicktide.llm import jaccard, packing, quality, queries, secrets, substrings
from clicktide.session import build_session
from clicktide.sinks.outputs import JobOutputs
from clicktide.storage import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from an earlier document, and drop documents left empty."""
    return substrings.remove_passages(docs, substrings.find_repeated_passages(docs))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with redaction markers. No documents are dropped."""
    return secrets.redact_secrets(docs, secrets.find_secrets(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and its position in a packed sequence."""
    return packing.pack_chunks(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secret_redaction", secret_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing intermediate Parquet results to shared storage."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = queries.read_table(spark, sf_dir)
    intermediates = []
    with ScratchSpace() as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
            scratch.release(*intermediates)
            intermediates = [docs]
        # Packing materializes its own chunks, so its result does not need the cleaned documents.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence to ``sequences``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the job's own folder"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        outputs = JobOutputs(spark, args.output, "corpus-pipeline")
        outputs.replace(
            "sequences", packing.assemble_sequences(run(spark, args.tables))
        )


if __name__ == "__main__":
    main()
