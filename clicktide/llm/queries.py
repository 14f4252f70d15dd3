"""Predefined queries over a directory with ``documents``, ``labels`` and ``embeddings`` tables.

Queries that can be expressed in SQL are followed by an equivalent DuckDB statement.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from clicktide.llm import bpe, packing, quality, search, secrets
from clicktide.llm.documents import ROW_KEY, WORD, text_hash, left_join_on_row_key
from clicktide.llm.jaccard import JaccardThreshold, find_near_duplicate_groups
from clicktide.llm.language_model import score_documents
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.substrings import find_repeated_passages
from clicktide.llm.toxicity import score_toxicity, train_toxicity
from clicktide.llm.vocabulary import Vocabulary, resolve_tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_LOWER_CASE_WORDS = f"""(
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD}') AS words
    FROM documents)"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model using stupid backoff."""
    return score_documents(read_table(spark, data_dir))


LANGUAGE_MODEL_SCORES_SQL = f"""
    WITH placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM {_LOWER_CASE_WORDS}),
    grams AS (
        SELECT doc_id, place, unnest([1, 2, 3]) AS n,
               unnest([word, two, older || ' ' || two]) AS gram
        FROM (SELECT *, lag(word) OVER w || ' ' || word AS two, lag(word, 2) OVER w AS older
              FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place))),
    elsewhere AS (
        SELECT *, count(gram) OVER (PARTITION BY gram)
                  - count(gram) OVER (PARTITION BY gram, doc_id) AS times
        FROM grams),
    counted AS (
        SELECT doc_id, place, list(times ORDER BY n) AS c,
               lag(c) OVER (PARTITION BY doc_id ORDER BY place) AS context,
               count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS others,
               CASE WHEN c[3] > 0 THEN 3 WHEN c[2] > 0 THEN 2 ELSE 1 END AS used
        FROM elsewhere GROUP BY doc_id, place),
    scored AS (
        SELECT *, least(place + 1, 3) - used AS backoffs,
               if(used > 1, c[used] / context[used - 1],
                  greatest(c[1], 1) / greatest(others, 1)) AS p
        FROM counted)
    SELECT doc_id, count(p) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
           count(*) FILTER (c[1] = 0) AS n_unknown,
           coalesce(fsum(log10(p * 0.4 ** backoffs)), 0) AS log10_score,
           10 ** (-log10_score / nullif(n_words, 0)) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with its ``base_failed`` and ``kept`` flags."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality.evaluate_quality(read_table(spark, data_dir), report=metrics)
    too_short, repetitive = (
        rule.rejects(*map(col, rule.measures)) for rule in quality.BASE_RULES
    )
    return quality_df.select(
        "doc_id", *metrics, (too_short | repetitive).alias("base_failed"), "kept"
    )


QUALITY_VERDICTS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD}') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '{WORD}')] AS lines
        FROM documents),
    runs AS (
        SELECT doc_id, place, list(word) OVER ahead AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
             range(8) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT (base_failed OR 100 * n_symbols > 5 * word_chars
                OR 100 * n_dup_lines > 60 * len(lines)
                OR 2 * len(regexp_extract_all(body, '[\pL\pM]')) < word_chars
                OR 2 * len(regexp_extract_all(body, '\p{{Lu}}')) > word_chars) AS kept
    FROM split LEFT JOIN covered USING (doc_id)"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by quantized inner product."""
    vector = search.quantize(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
          FROM vectors AS q JOIN vectors AS d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id)
    QUALIFY rank <= 5"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), JaccardThreshold(4, 85)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
        ]) AS shingle
        FROM {_LOWER_CASE_WORDS} WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, (SELECT count(*) FROM shingles AS s WHERE s.doc_id = r.doc_id) AS n_shingles,
           min(one) AS component_id
    FROM reached AS r GROUP BY doc_id"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document, using ``doc_id`` as the repository and ``source`` as owner.

    ``spans`` lists full matches as ``kind:start:end``, so an assignment's span includes the key
    name. ``base_sha256`` is the hash of that list restricted to the base detector kinds.
    """
    docs = read_table(spark, data_dir)
    kinds = [detector.kind for detector in secrets.DETECTORS]
    base_kinds = [detector.kind for detector in secrets.BASE_DETECTORS]
    kind_order = array_position(lit(kinds), col("kind"))
    label = concat_ws(":", "kind", "match_start", "end").alias("label")
    entries = sort_array(
        collect_list(struct("match_start", kind_order, "kind", "verdict", label))
    )
    secrets_by_doc = (
        secrets.find_secrets(docs).groupBy(*ROW_KEY).agg(entries.alias("found"))
    )
    findings = coalesce("found", array())

    def filter_by(field: str, *values: str) -> Column:
        return F.filter(findings, lambda entry: entry[field].isin(*values))

    def count_by(field: str, value: str) -> Column:
        return size(filter_by(field, value)).cast("long").alias(f"n_{value}")

    return left_join_on_row_key(
        docs.select("doc_id", text_hash()), secrets_by_doc
    ).select(
        "doc_id",
        *[count_by("kind", kind) for kind in base_kinds],
        sha2(array_join(filter_by("kind", *base_kinds)["label"], ","), 256).alias(
            "base_sha256"
        ),
        array_join(findings["label"], ",").alias("spans"),
        count_by("verdict", secrets.LIVE),
        count_by("verdict", secrets.EXAMPLE),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or approximately match an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are held out of training."""
    docs = read_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default vocabulary and chunk them for 1,024-token sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(resolve_tokenizer_file(TOKENIZER_FILE))
    return packing.chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token ids with a checksum."""
    chunks = training_pieces(read_table(spark, data_dir))
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(chunk_checksums, SEQUENCE_TOKENS)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(resolve_tokenizer_file(RANK_FILE))
    encoded = bpe.encode_documents(read_table(spark, data_dir), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        expr("length(packed) div 4").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with the position and text of each match."""
    return scan_licenses(read_table(spark, data_dir))
