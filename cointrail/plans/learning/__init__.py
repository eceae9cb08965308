"""Machine learning queries on addresses and transactions.

Under `output_dir`, a query saves its fitted model as `model` and its holdout metrics as
the table `evaluation`.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.ledger_index import open_ledger
from cointrail.models import classifiers, features, forecast, outliers, segments
from cointrail.operators.activity import compute_daily_counts
from cointrail.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scoped_path,
)
from cointrail.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)


def classify_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_categories: int = classifiers.MAX_CATEGORIES,
) -> DataFrame:
    """Train a classifier on tagged addresses and predict every address's owner category."""
    artifact_dir = output_dir or new_scoped_path(spark)
    predictions = classifiers.classify(
        _load_labelled_examples(spark, data_dir),
        f"{artifact_dir}/model",
        max_categories,
    )
    _save_evaluation(classifiers.evaluate_recall(predictions), artifact_dir)
    return predictions


def score_ransom_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every address by how closely its behaviour matches known ransom addresses."""
    artifact_dir = output_dir or new_scoped_path(spark)
    scores = classifiers.score_category(
        _load_labelled_examples(spark, data_dir), "ransom", f"{artifact_dir}/model"
    )
    _save_evaluation(classifiers.evaluate_auc(scores, "ransom"), artifact_dir)
    return scores


def segment_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_count: int = 8,
) -> DataFrame:
    """Segment all addresses by usage with unsupervised clustering."""
    model_dir = f"{output_dir or new_scoped_path(spark)}/model"
    usage, row_count = materialize_with_count(
        segments.compute_address_usage(open_ledger(spark, data_dir))
    )
    if not row_count:
        return usage.withColumn("segment_no", F.lit(0))
    segments.fit(usage, segment_count).save(model_dir)
    return segments.assign_segments(usage, PipelineModel.load(model_dir))


def forecast_daily_tx_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily transaction counts from trend and weekly seasonality; backtest on recent weeks."""
    daily_counts = compute_daily_counts(open_ledger(spark, data_dir))
    daily_forecast = materialize(
        forecast.forecast_daily_counts(daily_counts, horizon_days)
    )
    _save_evaluation(
        forecast.compute_holdout_error(daily_forecast),
        output_dir or new_scoped_path(spark),
    )
    return daily_forecast


def score_unusual_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank transactions by outlier score on amounts, fees, input/output counts and coin age."""
    tx_metrics = materialize(
        features.compute_transaction_metrics(open_ledger(spark, data_dir))
    )
    model = write_table(
        outliers.fit(tx_metrics), f"{output_dir or new_scoped_path(spark)}/model"
    )
    return outliers.score(tx_metrics, model)


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = read_table(spark, data_dir, "address_tags")
    return classifiers.build_labelled_examples(open_ledger(spark, data_dir), tags)


def _save_evaluation(evaluation: DataFrame, artifact_dir: str) -> None:
    """Write and log the evaluation metrics, which have at most one row per category."""
    saved_evaluation = write_table(evaluation, f"{artifact_dir}/evaluation")
    if _log.isEnabledFor(logging.INFO):
        for row in saved_evaluation.toLocalIterator():
            _log.info("held-out quality: %s", row.asDict())
