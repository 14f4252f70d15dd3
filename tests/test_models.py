"""Test model accuracy on a holdout day and check that the day does not leak into training."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clicktide.jobs import reports
from clicktide.models import anomalies, floods, forecast, propensity, recommendations
from clicktide.models.training import get_last_day, with_day, with_score
from clicktide.queries import predictions, sql
from clicktide.sources.tables import (
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    LOGIN_LOG,
    LOGIN_REVIEWS,
)
from tests.support import at, feed, make_df, collect_sorted_rows, fetch_sql_rows

EVENTS = sql.rows(
    "behavior_log", "behavior IN ('pv', 'fav', 'cart', 'buy')", "user_id", "item_id"
)
PICKS_SQL = f"""
    SELECT DISTINCT user_id, item_id, ts::DATE = max(ts::DATE) OVER () AS held_out FROM {EVENTS}"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def compute_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_interaction_split(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user_id, item_id, held_out in fetch_sql_rows(data_dir, PICKS_SQL):
        (holdout if held_out else train)[user_id].add(item_id)
    return train, holdout


def group_recommendations_by_user(recommendations_df):
    recs_by_user = defaultdict(list)
    for user_id, rank, item_id, score in collect_sorted_rows(recommendations_df):
        recs_by_user[user_id].append((item_id, score))
        assert rank == len(recs_by_user[user_id])
    return recs_by_user


def perturb_last_day(behavior_df):
    """Modify about half of the last day's events, leaving earlier days unchanged."""
    dated_df = with_day(behavior_df)
    should_perturb = (col("day") == get_last_day(dated_df)) & (F.hash("seq") % 2 == 0)
    replacements = {"behavior": lit("buy"), "item_id": lit(1), "category_id": lit(1)}
    return dated_df.withColumns(
        {
            name: when(should_perturb, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    ).drop("day")


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_recommendations_are_complete_unseen_and_no_worse_than_popularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train, holdout = load_interaction_split(data_dir)
    popularity = Counter(item for items in train.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    recs_by_user = group_recommendations_by_user(
        predictions.item_recommendations(spark, data_dir)
    )

    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for user_id, seen_items in train.items():
        unseen_items = [item for item in popular_items if item not in seen_items]
        items, scores = {item for item, _ in recs_by_user[user_id]}, [
            s for _, s in recs_by_user[user_id]
        ]
        assert len(items) == len(scores) == min(10, len(unseen_items))
        assert items <= set(unseen_items)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += bool(items & holdout[user_id])
        baseline_hits += bool(set(unseen_items[:10]) & holdout[user_id])
    assert hits >= baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(0)
    interactions = {
        (user, int(item) % 60) for user in range(30) for item in rng.zipf(1.3, user + 1)
    }
    interactions |= {(99, item) for item in range(57)}
    category_by_item = {item: item % 4 or None for _, item in interactions}
    events_df = make_df(
        spark,
        "user_id long, item_id long, category_id int",
        [(*p, category_by_item[p[1]]) for p in interactions],
    )
    recs_by_user = group_recommendations_by_user(
        recommendations.recommend(events_df, top=5, smoothing=2.0)
    )

    popularity = Counter(item for _, item in interactions)
    category_counts = Counter(category_by_item[item] for _, item in interactions)
    for user_id in {user for user, _ in interactions}:
        seen_items = {item for user, item in interactions if user == user_id}
        user_category_counts = Counter(category_by_item[item] for item in seen_items)
        scores = {
            item: user_count
            * (
                user_category_counts[category_by_item[item]]
                / category_counts[category_by_item[item]]
                + 2 / len(interactions)
            )
            for item, user_count in popularity.items()
            if item not in seen_items
        }
        expected = [
            score / (len(seen_items) + 2)
            for score in sorted(scores.values(), reverse=True)[:5]
        ]
        assert [score for _, score in recs_by_user[user_id]] == pytest.approx(expected)


@pytest.mark.parametrize("top", [5, 70])
def test_recommendations_are_exact_on_both_sides_of_category_candidate_cutoff(
    spark, top
):
    interactions = {(user, item) for user in range(140) for item in range(user + 1)}
    interactions |= {(200, item) for item in range(0, 300, 2)} | {
        (201, 63),
        (201, 126),
        (202, 127),
    }
    events_df = make_df(
        spark,
        "user_id long, item_id long, category_id int",
        [(*p, p[1] % 2) for p in interactions],
    )
    recs_by_user = group_recommendations_by_user(
        recommendations.recommend(events_df, top=top, smoothing=2.0)
    )

    popularity = Counter(item for _, item in interactions)
    category_counts = Counter(item % 2 for _, item in interactions)
    for user_id in {user for user, _ in interactions}:
        seen_items = {item for user, item in interactions if user == user_id}
        user_category_counts = Counter(item % 2 for item in seen_items)
        weights = [
            (user_category_counts[n] / category_counts[n] + 2 / len(interactions))
            / (len(seen_items) + 2)
            for n in range(2)
        ]
        candidates = [
            (item, weights[item % 2] * popularity[item])
            for item in popularity.keys() - seen_items
        ]
        expected = sorted(
            candidates, key=lambda candidate: (-candidate[1], candidate[0])
        )[:top]
        assert recs_by_user[user_id] == [
            (item, pytest.approx(score)) for item, score in expected
        ]


def test_recommendations_are_ranked_without_shuffle_after_final_join(spark, capsys):
    rows = [(user, (user + step) % 40, step) for user in range(40) for step in range(4)]
    events_df = make_df(spark, "user_id long, item_id long, category_id int", rows)
    recommendations.recommend(events_df).explain()
    plan_above_join = capsys.readouterr().out.split("Join")[0]
    assert "row_number" in plan_above_join and "Exchange" not in plan_above_join


def test_purchase_propensity_auc_is_comparable_to_purchase_count_baseline(
    spark, large_dir
):
    ground_truth_sql = f"""
        SELECT user_id, count(*) FILTER (held_out AND behavior = 'buy') > 0,
               count(*) FILTER (NOT held_out AND behavior = 'buy')
        FROM (SELECT *, ts::DATE = max(ts::DATE) OVER () AS held_out
              FROM {sql.rows("behavior_log", "true", "user_id")})
        GROUP BY user_id HAVING NOT bool_and(held_out) ORDER BY user_id"""
    user_ids, labels, purchase_counts = zip(
        *fetch_sql_rows(large_dir, ground_truth_sql)
    )
    result = list(
        zip(*collect_sorted_rows(predictions.purchase_propensity(spark, large_dir)))
    )
    assert result[:2] == [user_ids, labels]
    assert all(0 <= score <= 1 for score in result[2])
    assert compute_auc(labels, result[2]) >= compute_auc(labels, purchase_counts) - 0.03


def test_flood_warning_auc_is_comparable_to_click_time_span_baseline(spark, large_dir):
    ground_truth_sql = f"""
        SELECT user_id, ad_id, ts::DATE AS event_day, count(*) > 100,
               list(epoch(ts) ORDER BY seq)[:10] AS opening
        FROM {sql.rows("ad_click_log", "true", "user_id", "ad_id")}
        GROUP BY user_id, ad_id, event_day
        QUALIFY event_day = max(event_day) OVER () AND len(opening) = 10 ORDER BY ALL"""
    *group_keys, labels, initial_click_times = zip(
        *fetch_sql_rows(large_dir, ground_truth_sql)
    )
    *result, scores = zip(
        *collect_sorted_rows(predictions.click_flood_early_warning(spark, large_dir))
    )
    assert result == [*group_keys, labels]
    assert (
        compute_auc(labels, scores)
        >= compute_auc(labels, [min(t) - max(t) for t in initial_click_times]) - 0.05
    )


def test_saved_model_reproduces_written_scores(spark, shop_dir, output):
    clicks_df = AD_CLICK_LOG.read(spark, shop_dir)
    written_df = reports.score_floods(clicks_df, output)
    rescored_df = with_score(
        PipelineModel.load(f"{output}/model"),
        floods.build_initial_click_features(clicks_df),
    )
    assert set(collect_sorted_rows(written_df)) < set(
        collect_sorted_rows(rescored_df, *written_df.columns)
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, shop_dir):
    counts_sql = f"""
        SELECT category_id, {sql.period_end()}, count(*)
        FROM {sql.rows("behavior_log", "behavior = 'pv'", "category_id")} GROUP BY ALL"""
    views = Counter({row[:2]: row[2] for row in fetch_sql_rows(shop_dir, counts_sql)})
    result = collect_sorted_rows(predictions.category_view_forecast(spark, shop_dir))
    assert len(result) == 24 * len({category for category, _ in views})
    assert all(
        pv == views[category, end] and predicted >= 0
        for category, end, pv, predicted in result
    )
    baseline_sse = sum(
        (pv - views[c, end - pd.Timedelta(days=1)]) ** 2 for c, end, pv, _ in result
    )
    assert sum((pv - predicted) ** 2 for _, _, pv, predicted in result) <= baseline_sse


def test_segment_clusters_are_compact_and_converged(spark, shop_dir):
    segments_pdf = (
        predictions.visitor_segments(spark, shop_dir).toPandas().set_index("user_id")
    )
    labels = segments_pdf.pop("segment").to_numpy()
    points = segments_pdf.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    squared_errors = squared_distances[np.arange(len(labels)), labels]
    assert squared_errors.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize(
    "predict",
    [
        lambda events_df: propensity.backtest(events_df)[1].drop("bought"),
        lambda events_df: forecast.backtest(events_df).drop("pv"),
        lambda events_df: recommendations.recommend(
            recommendations.select_training_events(events_df)
        ),
    ],
    ids=["propensity", "forecast", "recommendations"],
)
def test_holdout_day_does_not_leak_into_predictions(spark, data_root, predict):
    behavior_df = BEHAVIOR_LOG.read(spark, f"{data_root}/sf0.001")
    original, perturbed = (
        collect_sorted_rows(predict(df))
        for df in (behavior_df, perturb_last_day(behavior_df))
    )
    assert [row[:-1] for row in original] == [row[:-1] for row in perturbed]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in perturbed]
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.purchase_propensity,
        predictions.click_flood_early_warning,
        predictions.category_view_forecast,
        predictions.visitor_segments,
        predictions.login_anomaly_scores,
    ],
)
def test_models_return_finite_values_on_edge_case_data(spark, odd_dir, query):
    values = [row[-1] for row in collect_sorted_rows(query(spark, odd_dir))]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)


def test_propensity_scores_users_with_one_day_of_history(spark):
    events = [
        (1, 5, 1, "pv", at(0)),
        (2, 5, 1, "buy", at(0)),
        (1, 5, 1, "buy", at(86_400)),
    ]
    _, scores_df = propensity.backtest(feed(spark, BEHAVIOR_LOG, events))
    assert collect_sorted_rows(scores_df) == [(1, True, 0.5), (2, False, 0.5)]


def test_repeated_attack_logins_remain_anomalous(spark):
    # Synthetic logins from IP ranges reserved for documentation.
    routine_logins = [
        (1, "192.0.2.1", "success", at(day * 86_400 + 9 * 3600)) for day in range(30)
    ]
    benign_failure = [(1, "192.0.2.1", "fail", at(9 * 3600))]
    attack_logins = [
        (1, "203.0.113.9", "fail", at(3 * 3600 + second)) for second in range(50)
    ]
    new_user_login = [(2, "192.0.2.2", "success", at(9 * 3600))]
    logins_df = feed(
        spark,
        LOGIN_LOG,
        routine_logins + benign_failure + new_user_login + attack_logins,
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            anomalies.login_anomaly_scores(logins_df), "seq", "score"
        )
    ]
    assert len(scores) == 82
    assert min(scores[-50:]) > 2 * max(scores[:-50])


def test_labeled_attacks_score_higher_than_owner_logins(spark, shop_dir):
    reviews_df = LOGIN_REVIEWS.read(spark, shop_dir).where(
        "verdict in ('attack', 'owner')"
    )
    labels_df = reviews_df.selectExpr(
        "login_seq as seq", "verdict = 'attack' as attack"
    )
    labeled_scores_df = predictions.login_anomaly_scores(spark, shop_dir).join(
        labels_df, "seq"
    )
    assert (
        compute_auc(*zip(*collect_sorted_rows(labeled_scores_df, "attack", "score")))
        > 0.75
    )


@pytest.mark.parametrize(("hours", "weight"), [((1, 2), 1.0), ((2, 1), 0.0)])
def test_category_weight_reflects_stability_of_hourly_profile(spark, hours, weight):
    views = [(1, 0, 1, 10), (2, 0, 2, 10), (1, 1, hours[0], 10), (2, 1, hours[1], 10)]
    history_df = make_df(spark, "category_id int, day long, hour long, pv long", views)
    assert forecast.fit_category_weight(history_df) == weight


def test_saved_models_score_new_data(spark, shop_dir, tmp_path):
    buyer_train_dir, flood_train_dir, buyer_scores_dir, flood_scores_dir = (
        str(tmp_path / str(i)) for i in range(4)
    )
    reports.score_buyers(BEHAVIOR_LOG.read(spark, shop_dir), buyer_train_dir)
    frequent_buyer_events = [
        (2, 5, 1, action, at(0)) for action in ("pv", "cart", "buy") * 9
    ]
    behavior_df = feed(
        spark, BEHAVIOR_LOG, [(1, 5, 1, "pv", at(0)), *frequent_buyer_events]
    )
    scores = dict(
        collect_sorted_rows(
            reports.predict_buyers(
                behavior_df, buyer_scores_dir, model=f"{buyer_train_dir}/model"
            )
        )
    )
    assert 0 < scores[1] < scores[2] < 1

    reports.score_floods(AD_CLICK_LOG.read(spark, shop_dir), flood_train_dir)
    clicks = [(gap, 1, None, None, at(n * gap)) for gap in (1, 3000) for n in range(10)]
    scored_df = reports.predict_floods(
        feed(spark, AD_CLICK_LOG, clicks),
        flood_scores_dir,
        model=f"{flood_train_dir}/model",
    )
    scores = dict(collect_sorted_rows(scored_df, "user_id", "score"))
    assert scores[1] > scores[3000]
