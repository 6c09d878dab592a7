from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipelake.domain import CATEGORIES
from swipelake.models import anomalies, declines, queries
from tests import brute_force
from tests.builders import add_seconds, load, make_txn, make_typed_df, write_dataset
from tests.comparison import assert_same_rows, collect_rows

HOLDOUT = str(queries.HOLDOUT_START)


def is_held_out(row: dict) -> bool:
    return row["txn_datetime"] is not None and str(row["txn_datetime"]) >= HOLDOUT


def assert_same_scores(left_df, right_df, column: str):
    scores = [
        sorted(value for (value,) in collect_rows(df.select(column)))
        for df in (left_df, right_df)
    ]
    assert scores[0] and scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_decline_model_auc_and_calibration_on_holdout(spark, larger_data):
    scored_df = queries.decline_probability_model(spark, larger_data)
    labels, probabilities = zip(
        *collect_rows(scored_df.select("declined", "decline_probability"))
    )
    holdout_rows = filter(is_held_out, brute_force.transactions(larger_data))
    status_counts = Counter(row["txn_status"] for row in holdout_rows)

    assert Counter(labels) == {
        True: status_counts["Declined"],
        False: status_counts["Approved"],
    }
    assert brute_force.area_under_roc(labels, probabilities) > 0.68
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.015)


def test_saved_decline_model_scores_by_card_history(spark, root):
    history = [make_txn(card_number="bad", txn_status="Declined")] * 50 + [
        make_txn(card_number="good")
    ] * 200
    declines.train(make_typed_df(spark, history), root)
    cards = ["good", "unseen", None, "bad"]
    attempts_df = make_typed_df(
        spark, [make_txn(card_number=card, txn_status=None) for card in cards]
    )
    scored_df = declines.score(declines.DeclineModel.load(spark, root), attempts_df)
    probability_by_card = dict(
        collect_rows(scored_df.select("card_number", "decline_probability"))
    )
    p_good, p_unseen, p_null, p_bad = map(probability_by_card.get, cards)
    assert (
        0 < p_good < 0.1
        and p_unseen == p_null == pytest.approx(0.2, abs=0.02)
        and 0.5 < p_bad < 1
    )


def test_holdout_labels_do_not_leak_into_decline_model(spark, awkward_data, tmp_path):
    flipped_status = {"Approved": "Declined", "Declined": "Approved"}
    rows = [
        (
            {**row, "txn_status": flipped_status.get(row["txn_status"])}
            if is_held_out(row)
            else row
        )
        for row in load(awkward_data, "card_txns")
    ]
    data_dirs = (awkward_data, write_dataset(tmp_path, card_txns=rows))
    scored_dfs = (
        queries.decline_probability_model(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_scores(*scored_dfs, "decline_probability")


# The smaller sample has fewer than 20 fraud cases in the holdout set, and some are mislabelled.
@pytest.mark.parametrize("sample, least_area", [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_fraud_day_classifier_meets_auc_threshold(spark, data_root, sample, least_area):
    scored_df = queries.fraud_day_classifier(spark, f"{data_root}/{sample}")
    expected_labels = defaultdict(bool)
    for row in load(f"{data_root}/{sample}", "fraud_reviews"):
        key = row["card_number"], row["txn_date"]
        if (
            None not in (*key, row["is_fraud"])
            and row["txn_date"] >= queries.HOLDOUT_START
        ):
            expected_labels[key] |= row["is_fraud"]
    rows = collect_rows(scored_df)

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, is_fraud) for key, is_fraud in expected_labels.items()],
    )
    _, _, labels, probabilities = zip(*rows)
    assert brute_force.area_under_roc(labels, probabilities) > least_area


def test_holdout_labels_and_future_rows_do_not_leak_into_fraud_model(
    spark, awkward_data, tmp_path
):
    reviews = [
        (
            {**row, "is_fraud": not row["is_fraud"]}
            if row["is_fraud"] is not None and str(row["txn_date"]) >= HOLDOUT
            else row
        )
        for row in load(awkward_data, "fraud_reviews")
    ]
    rows = load(awkward_data, "card_txns")
    rows += [{**row, "txn_datetime": "2027-01-01 00:00:00"} for row in rows[:500]]
    data_dirs = (
        awkward_data,
        write_dataset(tmp_path, card_txns=rows, fraud_reviews=reviews),
    )
    scored_dfs = (
        queries.fraud_day_classifier(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_scores(*scored_dfs, "fraud_probability")


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    review = {
        "review_id": 1,
        "card_number": "c9",
        "txn_date": date(2025, 11, 1),
        "is_fraud": True,
    }
    row = make_txn(txn_datetime="2025-11-01 10:00:00", merch_name=None, txn_amount=None)
    data_dir = write_dataset(tmp_path, card_txns=[row], fraud_reviews=[review])

    assert (
        queries.decline_probability_model(spark, data_dir).first().decline_probability
        == 0.5
    )
    assert (
        queries.fraud_day_classifier(spark, data_dir).first().fraud_probability == 0.5
    )
    assert (
        queries.merchant_category_imputation(spark, data_dir).first().predicted_cat
        in CATEGORIES
    )
    assert queries.customer_clusters(spark, data_dir).isEmpty()
    assert (
        queries.transaction_anomaly_scores(spark, data_dir).first().anomaly_score == 0
    )


@pytest.mark.parametrize("data", ["sample_data", "larger_data", "awkward_data"])
def test_clusters_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(lambda: np.zeros(6))
    for row in load(data_dir, "card_txns"):
        if row["txn_status"] == "Approved" and row["merch_cat"] in CATEGORIES:
            counts[row["person_name"]][CATEGORIES.index(row["merch_cat"])] += 1
    counts.pop(None, None)
    totals = {name: row.sum() for name, row in counts.items() if row.sum() >= 10}
    names, txn_counts, labels, distances = zip(
        *collect_rows(queries.customer_clusters(spark, data_dir))
    )

    assert dict(zip(names, txn_counts)) == totals and set(labels) <= set(range(5))
    profiles = np.array([counts[name] / totals[name] for name in names])
    centroids = {
        label: profiles[np.array(labels) == label].mean(axis=0) for label in set(labels)
    }
    assigned_dist = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    nearest_dist = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert distances == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    assert (assigned_dist**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_one_cluster(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, card_txns=[make_txn(person_name=name) for name in "abc" * 10]
    )
    assert_same_rows(
        queries.customer_clusters(spark, data_dir), [(n, 10, 0, 0.0) for n in "abc"]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, larger_data):
    revenue = Counter()
    for row in brute_force.transactions(larger_data):
        if row["txn_status"] in ("Approved", "Pending") and row["txn_datetime"]:
            revenue[row["merch_cat"], row["txn_datetime"].date()] += (
                row["txn_amount"] or 0
            )
    rows = collect_rows(queries.category_revenue_forecast(spark, larger_data))

    forecast_keys = [
        (category, date(2025, 12, day))
        for category in CATEGORIES
        for day in range(1, 32)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, revenue[key]) for key in forecast_keys]
    )
    total_abs_error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in rows
    )
    baseline_week_start = date(2025, 11, 24)
    assert total_abs_error < sum(
        abs(
            revenue[category, day]
            - revenue[category, baseline_week_start + timedelta(day.weekday())]
        )
        for category, day in forecast_keys
    )


def test_forecast_is_bounded_and_has_no_target_month_leakage(spark, any_data, tmp_path):
    outlier_txn = make_txn(txn_datetime="2025-12-01 00:00:00", txn_amount="9999999.00")
    modified_dir = write_dataset(
        tmp_path, card_txns=[*load(any_data, "card_txns"), outlier_txn]
    )
    forecast_dfs = [
        queries.category_revenue_forecast(spark, data_dir)
        for data_dir in (any_data, modified_dir)
    ]
    assert_same_scores(*forecast_dfs, "forecast_revenue")
    assert (
        forecast_dfs[0].filter(F.col("forecast_revenue").between(0, 1e9)).count() == 186
    )


def test_category_imputation_accuracy_on_holdout(spark, larger_data):
    predictions_df = queries.merchant_category_imputation(spark, larger_data)
    pairs = collect_rows(predictions_df.select("merch_cat", "predicted_cat"))
    assert Counter(label for label, _ in pairs) == Counter(
        row["merch_cat"]
        for row in brute_force.transactions(larger_data)
        if row["merch_cat"] not in CATEGORIES
        or not row["txn_datetime"]
        or is_held_out(row)
    )
    assert {prediction for _, prediction in pairs} == set(CATEGORIES)
    assert (
        np.mean(
            [label == prediction for label, prediction in pairs if label in CATEGORIES]
        )
        > 0.9
    )


def test_category_imputation_uses_merchant_name_and_ignores_row_label(spark, tmp_path):
    history = [
        make_txn(merch_name="Old Kitchen", merch_cat="Dining"),
        make_txn(merch_name="Old Greens"),
    ] * 20
    history += [make_txn(merch_name="Old Clinic", merch_cat="Health")] * 20
    expected = {"OLD KITCHEN #4": "Dining", "New Clinic": "Health"}
    rows = [
        make_txn(merch_name=name, merch_cat="Travel", txn_datetime=None)
        for name in expected
    ]
    data_dir = write_dataset(tmp_path, card_txns=history + rows)
    predictions_df = queries.merchant_category_imputation(spark, data_dir)
    assert_same_rows(
        predictions_df.select("merch_name", "predicted_cat"), expected.items()
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    timestamps = (add_seconds("2025-01-01 12:00:00", day * 86400) for day in range(200))
    normal_txns = [
        make_txn(
            job_id="usual", txn_amount=str(400 + day * 7 % 200), txn_datetime=timestamp
        )
        for day, timestamp in enumerate(timestamps)
    ]
    anomalous_txns = [
        make_txn(job_id="amount", txn_amount="90000"),
        make_txn(job_id="hour", txn_amount="500", txn_datetime="2025-02-01 03:00:00"),
        make_txn(job_id="place", txn_amount="500", city="Far"),
        make_txn(job_id="merchant", txn_amount="500", merch_name="New"),
    ]
    # Values that are anomalous for the first card are normal for the second.
    second_card = {
        "card_number": "c2",
        "txn_amount": "90000",
        "city": "Far",
        "merch_name": "New",
    }
    normal_txns += [make_txn(job_id="usual", **second_card)] * 50 + [
        make_txn(job_id="usual", card_number=None)
    ]
    scored_df = anomalies.compute_anomaly_scores(
        make_typed_df(spark, normal_txns + anomalous_txns)
    )
    result_df = scored_df.select("job_id", "main_reason", "anomaly_score")
    ranked = collect_rows(result_df.orderBy(F.desc("anomaly_score")))

    assert len(ranked) == len(normal_txns) + len(anomalous_txns)
    assert all(
        anomaly_type == reason and score > 4
        for anomaly_type, reason, score in ranked[:4]
    )
    assert all(0 <= score < 1 for _, _, score in ranked[4:])


def test_every_transaction_gets_a_finite_anomaly_score(spark, any_data):
    scored_df = queries.transaction_anomaly_scores(spark, any_data)
    finite_df = scored_df.filter(F.col("anomaly_score").between(0, 1000))
    assert finite_df.count() == len(load(any_data, "card_txns"))
