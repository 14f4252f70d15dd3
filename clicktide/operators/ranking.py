"""Top-N and first-N selection per group, and leaderboard formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    least,
    lit,
    sort_array,
    struct,
)

from clicktide.functions.time import format_utc_timestamp
from clicktide.operators.sequences import total, with_preceding_aggregates

GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, with a 1-based ``rank``.

    Ties are broken by ascending ``tiebreak_col``. Spark applies the limit inside each map task, so
    large groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(score_col), tiebreak_col)
    )
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, row_number.alias("rank"), *other_cols).filter(
        col("rank") <= n
    )


def first_n_by_arrival(
    df: DataFrame, keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``seq``, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark applies the limit before the shuffle. For larger
    ``n``, hot keys are split across tasks instead.
    """
    if n <= int(df.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
        ranked = df.withColumn(rank_col, row_number)
    else:
        preceding_counts = with_preceding_aggregates(
            df, keys, ["seq"], **{rank_col: total(lit(1))}
        )
        ranked = preceding_counts.withColumn(
            rank_col, (least(rank_col, lit(n)) + 1).cast("int")
        )
    return ranked.filter(col(rank_col) <= n)


def format_leaderboard(ranked: DataFrame, line: Column) -> DataFrame:
    """Format each window's ranking as a ``report``: the window end, then one ``line`` per rank."""
    entry = struct("rank", concat(lit("No"), "rank", lit(": "), line).alias("text"))
    lines = array_join(sort_array(collect_list(entry))["text"], "\n")
    return ranked.groupBy("window_end").agg(
        concat_ws("\n", format_utc_timestamp("window_end"), lines).alias("report")
    )
