"""Finding credentials, and telling live ones from examples by who holds them.

Patterns propose candidates. Their hashes are then counted over the whole corpus by distinct
repository and owner: a value that many owners publish is a copied example, while one that stays
with its owner and looks random is probably live. Only hashes are shuffled or stored, never values.
Everything is done in built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from clicktide.llm.documents import ROW_KEY, replace_spans, text_hash, sanitize_text
from clicktide.operators.skew import salted_join
from clicktide.storage import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

MIN_DISTINCT_CHARACTERS = 5
# Fragments that people type where a real value belongs.
PLACEHOLDER_HINTS = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
)


@dataclass(frozen=True)
class SecretDetector:
    """A kind of secret: ``group`` of ``pattern``, which must end where the match ends.

    Matches are leftmost and do not overlap; those whose secret is under ``min_length`` are then
    dropped. A ``tentative`` detector is too loose to trust, so it reports only live values.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", r"[0-9a-f]{24,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    SecretDetector(
        "bearer", r"Bearer ([A-Za-z0-9+/_.=~-]{16,})", group=1, tentative=True
    ),
    SecretDetector(
        "url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1, tentative=True
    ),
    SecretDetector(
        "key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{40,})", group=1, tentative=True
    ),
    SecretDetector(
        "random",
        r"(?<![\w+-])(?=[\w+-]{32})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]++={0,2}",
        tentative=True,
    ),
)


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
    detectors: Sequence[SecretDetector] = DETECTORS,
) -> DataFrame:
    """List every secret with its ``kind``, ``start`` and ``end`` in code points, and ``verdict``.

    The other columns are ``doc_id``, ``text_hash``, the ``match_start`` that takes in a name before
    the value, the value's ``sha256``, ``n_repositories`` and ``n_owners``. ``owner`` and
    ``repository`` name columns of the documents. A value is an ``example`` once it has both
    ``example_owners`` and ``example_repositories``; otherwise it is a ``placeholder`` if it looks
    typed, and ``live`` if not.

    All null owners count as one owner, and likewise an owner's null repositories. A repeated row
    gives its secrets once. Rows without a ``doc_id`` are scanned like any other.
    """
    candidates = materialize(
        _find_candidates(docs, owner, repository, detectors), "candidates"
    )
    ownership = candidates.groupBy("sha256").agg(
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
        count_distinct(struct("owner")).alias("n_owners"),
    )
    widely_copied = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(widely_copied, EXAMPLE).when(col("typed"), PLACEHOLDER).otherwise(LIVE)
    )
    sightings = candidates.filter("first_sighting")
    return (
        salted_join(sightings, ownership, ["sha256"])
        .withColumn("verdict", verdict)
        .filter(~col("tentative") | (col("verdict") == LIVE))
        .select(
            *ROW_KEY,
            "kind",
            "match_start",
            "start",
            "end",
            *ownership.columns,
            "verdict"
        )
    )


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace rows of :func:`find_secrets` by ``[SECRET]``, or ``[EXAMPLE]`` if they are not live.

    All documents stay, and those without a listed secret are unchanged.
    """
    fill = when(col("verdict") == LIVE, "[SECRET]").otherwise("[EXAMPLE]")
    return replace_spans(docs, secrets.withColumn("fill", fill), unit="(?s).")


def _find_candidates(
    docs: DataFrame, owner: str, repository: str, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Locate matches. A match ends at the running sum of all gaps and matches up to it."""
    rows = docs.select(
        col("doc_id").cast("long"),
        text_hash(),
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        sanitize_text().alias("text"),
    )
    holder = ["owner", "repository"]
    matches = concat(
        *[_extract_matches(col("text"), detector) for detector in detectors]
    )
    along_text = Window.partitionBy(*ROW_KEY, *holder, "kind").orderBy("number")
    among_holders = Window.partitionBy(*ROW_KEY, "kind", "number").orderBy(*holder)
    return (
        rows.select(*ROW_KEY, *holder, inline(matches))
        .distinct()
        .withColumn("end", F.sum("advance").over(along_text))
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("first_sighting", row_number().over(among_holders) == 1)
        .drop("number", "advance", "length", "match_length", "long_enough")
    )


def _extract_matches(text: Column, detector: SecretDetector) -> Column:
    def describe(found: Column, number: Column) -> Column:
        value = found["value"]
        plain = size(array_distinct(split(value, ""))) < MIN_DISTINCT_CHARACTERS
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.tentative).alias("tentative"),
            number.alias("number"),
            (length(found["gap"]) + length(found["match"])).alias("advance"),
            length(found["match"]).alias("match_length"),
            length(value).alias("length"),
            (length(value) >= detector.min_length).alias("long_enough"),
            sha2(value, 256).alias("sha256"),
            (plain | value.rlike(PLACEHOLDER_HINTS)).alias("typed"),
        )

    pattern = lit(detector.pattern)
    pieces = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    matches = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    return when(text.rlike(detector.pattern), transform(matches, describe)).otherwise(
        array()
    )
