"""ML job tests, evaluated on held-out rows or on synthetic data with known structure."""

from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cointrail import Ledger
from cointrail.functions.dates import SECONDS_PER_DAY
from cointrail.models import classifiers, forecast, segments
from cointrail.plans import learning, network
from cointrail.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    select,
    write_tables,
)


@pytest.fixture(scope="module")
def examples(spark, large_sample_dir):
    tags_df = read_table(spark, large_sample_dir, "address_tags")
    return classifiers.build_labelled_examples(
        Ledger.read(spark, large_sample_dir), tags_df
    )


@pytest.fixture(scope="module")
def predictions(examples, tmp_path_factory):
    return classifiers.classify(
        examples, str(tmp_path_factory.mktemp("forest") / "model")
    )


def test_classifier_recall_on_test_split(predictions):
    outcomes = defaultdict(list)
    for _, split, actual, predicted in collect_sorted_rows(predictions):
        assert predicted is not None
        if split == "test":
            outcomes[actual].append(predicted == actual)
    recalls = [
        (category, len(hits), float(mean(hits))) for category, hits in outcomes.items()
    ]
    assert mean(recall for *_, recall in recalls) >= 0.5
    assert_same_rows(classifiers.evaluate_recall(predictions), recalls)


def test_predictions_are_independent_of_test_labels_and_row_order(
    examples, predictions, tmp_path
):
    relabel_expr = F.expr("if(data_split = 'test', 'other', known_category)")
    relabelled_df = examples.withColumn("known_category", relabel_expr).repartition(5)
    rerun_df = classifiers.classify(relabelled_df, str(tmp_path / "model"))
    assert collect_sorted_rows(rerun_df.drop("known_category")) == collect_sorted_rows(
        predictions.drop("known_category")
    )


def test_ransom_score_auc_on_test_split(examples, tmp_path):
    scores_df = classifiers.score_category(examples, "ransom", str(tmp_path / "model"))
    test_pdf = scores_df.where("data_split = 'test'").toArrow().to_pandas()
    positives = test_pdf.score[test_pdf.is_ransom]
    negatives = test_pdf.score[~test_pdf.is_ransom]
    auc = (
        np.sign(np.subtract.outer(positives.to_numpy(), negatives.to_numpy())).mean()
        + 1
    ) / 2
    assert auc >= 0.85
    expected = [(len(positives), len(negatives), float(auc))]
    assert_same_rows(classifiers.evaluate_auc(scores_df, "ransom"), expected)


def test_classifiers_learn_synthetic_pattern_and_save_metrics(spark, tmp_path):
    # Synthetic data: ransom outputs are 2 BTC, mining 50. Superseded and null tags must be ignored.
    outputs = [("orphan", 0, 0, None)]
    tags = [(0, "{never paid}", "ransom", None)]
    categories = {}
    for i in range(1, 121):
        address, category = f"{{a{i}}}", "mining" if i % 3 else "ransom"
        categories[address] = category
        outputs += [(f"t{i}", 2 if category == "ransom" else 50, 0, address)] * 2
        if i <= 100:
            tag_history = enumerate(["exchange", category, None])
            tags += [
                (1000 * version + i, address, label, None)
                for version, label in tag_history
            ]
    data_dir = write_tables(tmp_path / "data", ledger_vout=outputs, address_tags=tags)

    predictions_df = learning.classify_addresses(spark, data_dir, f"{tmp_path}/classes")
    assert (
        dict(
            collect_sorted_rows(predictions_df.select("address", "predicted_category"))
        )
        == categories
    )
    split_counts = collect_sorted_rows(predictions_df.groupBy("data_split").count())
    assert split_counts == [("test", 20), ("train", 80), ("unlabelled", 20)]
    recall_df = spark.read.parquet(f"{tmp_path}/classes/evaluation")
    assert collect_sorted_rows(recall_df) == [("mining", 14, 1.0), ("ransom", 6, 1.0)]

    learning.score_ransom_addresses(spark, data_dir, f"{tmp_path}/ransom")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ransom/evaluation")) == [
        (6, 14, 1.0)
    ]


def test_training_on_a_single_category(spark, messy_dir, tmp_path):
    tags_df = read_table(spark, messy_dir, "address_tags").where(
        "category = 'exchange'"
    )
    examples_df = classifiers.build_labelled_examples(
        Ledger.read(spark, messy_dir), tags_df
    )
    addresses = select(
        messy_dir, "SELECT DISTINCT address FROM outputs WHERE address IS NOT NULL"
    )
    predictions = collect_sorted_rows(
        classifiers.classify(examples_df, str(tmp_path / "classes"))
    )
    assert [(row[0], row[-1]) for row in predictions] == [
        (*row, "exchange") for row in addresses
    ]
    scores_df = classifiers.score_category(
        examples_df, "ransom", str(tmp_path / "ransom")
    )
    assert collect_sorted_rows(scores_df.select("score").distinct()) == [(0.5,)]


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_dir, tmp_path
):
    segments_df = learning.segment_addresses(spark, sample_dir, str(tmp_path))
    pdf = segments_df.toArrow().to_pandas()
    received = pdf.received_btc.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(pdf.receipt_count), np.log1p(received), pdf.spent_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment_no) == set(range(8))
    centroids = np.array([features[pdf.segment_no == i].mean(axis=0) for i in range(8)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(features)), pdf.segment_no]
    assert (assigned_distances == squared_distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.2 * (features**2).sum()

    model = PipelineModel.load(str(tmp_path / "model"))
    active_df = segments_df.where("receipt_count > 5")
    assert collect_sorted_rows(
        segments.assign_segments(active_df.drop("segment_no"), model)
    ) == collect_sorted_rows(active_df)


def test_fewer_distinct_points_than_segments(spark, tmp_path):
    # Synthetic data: nothing is spent, so one feature is constant. A negative sum is clipped to 0.
    payments = [(5, "{A}"), (5, "{B}"), (0, "{C}"), (-3, ""), (1, None)]
    outputs = [("t", value, n, address) for n, (value, address) in enumerate(payments)]
    segments_df = learning.segment_addresses(
        spark, write_tables(tmp_path, ledger_vout=outputs * 2)
    )
    assignments = dict(collect_sorted_rows(segments_df.select("address", "segment_no")))
    assert len(assignments) == 4
    assert (
        assignments["{A}"]
        == assignments["{B}"]
        != assignments["{C}"]
        == assignments[""]
    )


def make_growing_series(spark, num_days: int, held_out_factor: int = 1):
    count_expr = f"(200 + id) * if(id % 7 < 2, 1, 2) * if(id >= {num_days - 28}, {held_out_factor}, 1)"
    return spark.range(num_days).selectExpr(
        "int(15000 + id) AS day", f"{count_expr} AS tx_count"
    )


def test_forecast_learns_trend_and_seasonality_from_training_days_only(spark):
    rows = collect_sorted_rows(
        forecast.forecast_daily_counts(make_growing_series(spark, 210))
    )
    assert [actual is None for _, actual, _ in rows] == [False] * 28 + [True] * 28
    assert all(
        predicted == pytest.approx(actual, rel=0.08)
        for _, actual, predicted in rows[:28]
    )
    perturbed_rows = collect_sorted_rows(
        forecast.forecast_daily_counts(make_growing_series(spark, 210, 9))
    )
    assert [row[-1] for row in perturbed_rows] == [row[-1] for row in rows]


def test_forecast_is_robust_to_an_outlier_day(spark):
    outlier_expr = F.expr("if(day = 15140, 100000, tx_count)")
    series_df = make_growing_series(spark, 210).withColumn("tx_count", outlier_expr)
    rows = collect_sorted_rows(forecast.forecast_daily_counts(series_df))[:28]
    assert all(
        predicted == pytest.approx(actual, rel=0.08) for _, actual, predicted in rows
    )


def test_forecast_requires_twelve_weeks_of_history(spark):
    assert forecast.forecast_daily_counts(make_growing_series(spark, 83)).count() == 0
    assert forecast.forecast_daily_counts(make_growing_series(spark, 84)).count() == 56


def test_forecast_mae_on_noisy_counts_is_comparable_to_mean_baseline(
    spark, large_sample_dir, tmp_path
):
    rows = collect_sorted_rows(
        learning.forecast_daily_tx_counts(spark, large_sample_dir, str(tmp_path))
    )[:28]
    baseline_sql = f"SELECT count(*) / 28 FROM times WHERE DATE '{rows[0][0]}' - tx_date BETWEEN 1 AND 28"
    [(recent_mean,)] = select(large_sample_dir, baseline_sql)
    mae = mean(abs(predicted - actual) for _, actual, predicted in rows)
    assert mae <= 1.1 * mean(abs(recent_mean - actual) for _, actual, _ in rows)
    metrics = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_injected_anomalies_rank_highest(spark, tmp_path):
    # Synthetic data: uniform payments plus three anomalies (high fee, many outputs, old input).
    transactions, outputs, inputs = [], [], []
    for name in ["costly", "wide", "dormant", *(f"plain{i}" for i in range(100))]:
        amounts = {"costly": ["0.45"] * 2, "wide": ["0.009999"] * 100}.get(
            name, ["0.49995"] * 2
        )
        age_s = 900 * SECONDS_PER_DAY if name == "dormant" else 3_600
        transactions += [
            (name, "b", 10**9, 1, len(amounts)),
            (f"{name}-", "b", 10**9 - age_s, 1, 1),
        ]
        outputs += [(name, value, n, None) for n, value in enumerate(amounts)]
        outputs.append((f"{name}-", 1, 0, "{A}"))
        inputs += [(name, f"{name}-", 0), (f"{name}-", None, None)]
    data_dir = write_tables(
        tmp_path, ledger_tx=transactions, ledger_vout=outputs, ledger_vin=inputs * 2
    )
    ranked_rows = collect_sorted_rows(
        learning.score_unusual_transactions(spark, data_dir)
    )
    assert [row[0] for row in ranked_rows] == list(range(1, len(transactions) + 1))
    reasons = {tx_hash: reason for _, tx_hash, _, reason, *_ in ranked_rows[:3]}
    assert reasons.keys() == {"costly", "wide", "dormant"}
    assert reasons["dormant"] == "coin_age"
    assert reasons["costly"].startswith("fee")


def test_communities_match_payment_cliques(spark, tmp_path):
    # Synthetic data: two cliques joined by one payment, plus payments that link no two addresses.
    payments = [
        pair for clique in ("abcde", "vwxyz") for pair in permutations(clique, 2)
    ]
    payments += [
        ("e", "v"),
        ("self", "self"),
        ("a", None),
        (None, "z"),
        (None, "alone"),
    ]
    outputs, inputs = [], []
    for i, (sender, receiver) in enumerate(payments):
        outputs += [(f"fund{i}", 1, 0, sender), (f"pay{i}", 1, 0, receiver)]
        inputs += [(f"pay{i}", f"fund{i}", 0), (f"fund{i}", None, None)]
    data_dir = write_tables(tmp_path, ledger_vout=outputs * 2, ledger_vin=inputs * 2)
    expected = [
        (member, clique[0], 5) for clique in ("abcde", "vwxyz") for member in clique
    ]
    expected += [("alone", "alone", 1), ("self", "self", 1)]
    assert_same_rows(network.address_communities(spark, data_dir), expected)


def test_communities_have_high_modularity(spark, sample_dir):
    rows = collect_sorted_rows(network.address_communities(spark, sample_dir))
    labels = {address: label for address, label, _ in rows}
    sizes = Counter(labels.values())
    assert all(
        label <= address and size == sizes[label] for address, label, size in rows
    )
    edges = select(sample_dir, "FROM payments WHERE sender <> receiver")
    intra_community_share = mean(labels[a] == labels[b] for a, b in edges)
    volumes = Counter(labels[node] for edge in edges for node in edge)
    expected_share = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert intra_community_share - expected_share >= 0.6
