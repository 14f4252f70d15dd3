"""Test the generic operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.functions.slots import visitor_slot
from clicktide.functions.time import HOUR, MINUTE, SECOND, get_neighboring_periods
from clicktide.operators.bands import Band, band_join, with_band_match
from clicktide.operators.contenders import Contest
from clicktide.operators.ranking import GROUP_LIMIT_THRESHOLD, first_n_by_arrival, top_n
from clicktide.operators.sequences import (
    greatest,
    latest,
    least,
    total,
    with_preceding_aggregates,
)
from clicktide.operators.skew import SPLIT_COLUMN, HotKeys, lookup_join, salted_join
from clicktide.operators.windows import Sliding, sliding_counts
from clicktide.session import configured
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

SKEWED_SCHEMA = "seq long, key string, ts timestamp, value long"


def make_skewed_rows(count=400):
    """Generate rows with about 50% on one hot key, 25% null keys and many tied timestamps."""
    choice = random.Random(count).choice
    keys = ["hot"] * 8 + [None] * 4 + ["a", "b", "c", "d"]
    return [
        (
            seq - 50,
            choice(keys),
            at(choice([0, 0, 0, choice(range(-9, 9))])),
            choice([None, *range(-3, 4)]),
        )
        for seq in range(count)
    ]


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("keys", [[], ["key"], ["seq"]])
def test_preceding_aggregates_match_sequential_scan(spark, keys, reverse):
    rows = make_skewed_rows()
    aggregates = {
        agg.__name__: agg("value") for agg in (latest, greatest, least, total)
    }
    df = make_df(spark, SKEWED_SCHEMA, rows)
    result = with_preceding_aggregates(
        df, keys, ["ts", "seq"], reverse=reverse, **aggregates
    )

    expected, values_by_key = [], {}
    for seq, key, _, value in sorted(
        rows, key=lambda row: (row[2], row[0]), reverse=reverse
    ):
        preceding = values_by_key.setdefault(
            tuple({"key": key, "seq": seq}[name] for name in keys), []
        )
        last = preceding[-1] if preceding else None
        extremes = max(preceding, default=None), min(preceding, default=None)
        expected.append((seq, last, *extremes, sum(preceding)))
        preceding += [] if value is None else [value]
    assert result.columns == [*df.columns, *aggregates]
    assert_same_rows(collect_sorted_rows(result, "seq", *aggregates), expected)


def test_hot_key_is_split_into_small_partitions(spark):
    df = spark.range(90_000).selectExpr("id AS seq", "if(id % 3 = 0, -1, id) AS key")
    order_by = [lit(0).cast("long"), col("seq")]
    partitioner = HotKeys.find(df, ["key"], order_by)
    split_sizes = (
        partitioner.with_piece(df, ["key"], order_by)
        .filter("key = -1")
        .groupBy(SPLIT_COLUMN)
        .count()
    )
    assert split_sizes.agg(F.max("count")).first()[0] < 90_000 / 8
    assert df.filter(partitioner.contains(["key"])).count() == 30_000


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys.find(
        spark.range(50_000).select((col("id") % 5000).alias("key")), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, how):
    skewed_df = make_df(spark, SKEWED_SCHEMA, make_skewed_rows())
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    expected = collect_sorted_rows(skewed_df.join(lookup_df, ["key"], how))
    assert (
        collect_sorted_rows(salted_join(skewed_df, lookup_df, ["key"], how)) == expected
    )
    assert (
        collect_sorted_rows(lookup_join(skewed_df, lookup_df, ["key"], how)) == expected
    )
    assert (
        collect_sorted_rows(
            lookup_join(skewed_df, lookup_df, ["key"], how, max_bytes=0)
        )
        == expected
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="repeat"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_first_n_by_arrival_below_and_above_group_limit_threshold(spark, threshold):
    rows = make_skewed_rows()
    with configured(spark, {GROUP_LIMIT_THRESHOLD: threshold}):
        first_n_df = first_n_by_arrival(
            make_df(spark, SKEWED_SCHEMA, rows), ["key"], 40, "n"
        )
        result = collect_sorted_rows(first_n_df, "seq", "n")
    counts, expected = Counter(), []
    for seq, key, _, _ in rows:
        counts[key] += 1
        expected += [(seq, counts[key])] if counts[key] <= 40 else []
    assert result == expected


@pytest.mark.parametrize(
    ("size", "slide"), [(7, 7), (14, 7), (15, 5), (600, 5), (3000, 1)]
)
def test_sliding_counts_and_top_n_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    events = [
        (int(rng.paretovariate(0.7)), at(rng.randrange(-1500, 1500) / 2))
        for _ in range(300)
    ]
    window_counts = Counter()
    for key, ts in events:
        first_end = ts + timedelta(seconds=slide - ts.timestamp() % slide)
        window_counts.update(
            (first_end + step * SECOND, key) for step in range(0, size, slide)
        )
    df = make_df(spark, "key long, ts timestamp", events)
    window = Sliding(size * SECOND, slide * SECOND)
    expected_counts = sorted(
        (*group_key, count) for group_key, count in window_counts.items()
    )
    assert collect_sorted_rows(sliding_counts(df, ["key"], window)) == expected_counts

    ranks, expected_top_n = Counter(), []
    for (end, key), count in sorted(
        window_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[end] += 1
        expected_top_n += [(end, ranks[end], key, count)] if ranks[end] <= 3 else []
    assert collect_sorted_rows(Contest(df, "key", window, 3).board()) == sorted(
        expected_top_n
    )


def test_pruning_drops_long_tail_and_keeps_top_n_candidates(spark):
    minutes = range(-120, 120)
    events = [(0, at(minute * 60)) for minute in minutes for _ in range(3)]
    events += [(1, at(minute * 60)) for minute in minutes]
    events += [(10_000 + second, at(second)) for second in range(-6000, 6000, 10)]
    events += [(2, at(second)) for second in (-1, 0, 600) for _ in range(7)]
    df = make_df(spark, "key long, ts timestamp", events)
    window = Sliding(20 * MINUTE, MINUTE)
    unpruned = collect_sorted_rows(
        top_n(sliding_counts(df, ["key"], window), ["window_end"], "cnt", "key", 2)
    )
    pruner = Contest(df, "key", window, 2)
    assert collect_sorted_rows(pruner.contenders().select("key").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(pruner.board()) == unpruned
    assert {key for _, _, key, _ in unpruned} >= {0, 1, 2}


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (5, 10), (5, 0)])
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        Sliding(size * SECOND, slide * SECOND)


@pytest.mark.parametrize(("before", "after"), [(5, 3), (0, 0), (-1, 4)])
def test_band_operators_match_nested_loop_join(spark, before, after):
    choice = random.Random(before).choice
    left_rows, right_rows = (
        [(seq, choice(keys), at(choice(range(-150, 150)))) for seq in range(120)]
        for keys in ("aaabc", "aaabd")
    )
    left_df = make_df(spark, "seq long, key string, ts timestamp", left_rows)
    right_df = make_df(spark, "seq long, key string, other_ts timestamp", right_rows)
    band = Band(before * SECOND, after * SECOND)
    expected_pairs = [
        (seq, other_seq)
        for seq, key, ts in left_rows
        for other_seq, other_key, other_ts in right_rows
        if key == other_key and -band.before <= other_ts - ts <= band.after
    ]
    renamed_right_df = right_df.withColumnRenamed("seq", "other")
    joined_df = band_join(left_df, renamed_right_df, "key", "ts", "other_ts", band)
    assert collect_sorted_rows(joined_df, "seq", "other") == expected_pairs

    flagged_df = with_band_match(left_df, right_df, "key", "ts", "other_ts", band)
    assert collect_sorted_rows(flagged_df, "seq", "in_band", "first_partner_ts") == [
        (
            seq,
            seq in dict(expected_pairs),
            min(
                (ts for _, other_key, ts in right_rows if other_key == key),
                default=None,
            ),
        )
        for seq, key, _ in left_rows
    ]


def test_band_join_keeps_all_pairs_when_both_sides_are_skewed(spark):
    left_df = make_df(
        spark,
        "seq long, key string, ts timestamp",
        [(n, "a", at(0)) for n in range(60)],
    )
    right_df = left_df.toDF("other", "key", "other_ts")
    joined_df = band_join(
        left_df, right_df, "key", "ts", "other_ts", Band(SECOND, SECOND)
    )
    assert collect_sorted_rows(joined_df, "seq", "other") == list(
        product(range(60), repeat=2)
    )


@pytest.mark.parametrize("bits", [1, 12, 29])
def test_visitor_slot_matches_polynomial_hash(spark, bits):
    user_ids = [0, 7, -7, 2**63 - 1, -(2**63), *((-3) ** power for power in range(40))]
    expected = []
    for user_id in user_ids:
        slot = 0
        for character in str(user_id):
            slot = (slot * 61 + ord(character)) % 2**bits
        expected.append((user_id, slot))
    users_df = make_df(spark, "user_id long", [(user_id,) for user_id in user_ids])
    assert_same_rows(
        collect_sorted_rows(users_df.select("user_id", visitor_slot("user_id", bits))),
        expected,
    )


def test_neighboring_periods_include_partial_overlaps():
    assert get_neighboring_periods([5, 20], HOUR) == [5, 20]
    assert get_neighboring_periods([5], HOUR, before=MINUTE, after=HOUR) == [4, 5, 6]
    assert get_neighboring_periods([0, 1], HOUR, before=61 * MINUTE) == [-2, -1, 0, 1]
