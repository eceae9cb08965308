"""Random forest classifiers that predict an address's owner category from tagged addresses."""

from collections.abc import Mapping
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import ratio
from cointrail.ledger import ADDRESS_KEY, Ledger
from cointrail.models.features import build_address_features
from cointrail.operators.tags import get_latest_categories
from cointrail.scaling.ordering import with_running_aggregates
from cointrail.sources.scratch import materialize

# A labelled address goes to the test split if its `tag_id` is a multiple of this value.
HOLD_OUT_EVERY = 5

MAX_CATEGORIES = 100
TRAINING_ROWS_PER_TASK = 200_000
RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "seed": 0,
}


def build_labelled_examples(ledger: Ledger, tags: DataFrame) -> DataFrame:
    """Return `(address, data_split, known_category, features)` for every address in the ledger."""
    features = build_address_features(ledger)
    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    data_split = (
        F.when(F.isnull("tag_id"), "unlabelled")
        .when(F.col("tag_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    return materialize(
        assembler.transform(features)
        .join(get_latest_categories(tags), ADDRESS_KEY, "left")
        .withColumns({"data_split": data_split, "known_category": F.col("category")})
        .select("address", "data_split", "known_category", "features")
    )


def classify(
    examples: DataFrame, model_dir: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Fit and save a multiclass model, then reload it to add `predicted_category` to each example.

    With no training rows, no model is fitted and predictions are null. More than `max_categories`
    raises ValueError: every tree node stores a count per category, and that many suggests bad tags.
    """
    training = _select_training_rows(
        examples.withColumn("class", F.col("known_category"))
    )
    if class_counts := _count_by_class(training, max_categories):
        _fit_random_forest(training, class_counts).save(model_dir)
        predictions = PipelineModel.load(model_dir).transform(examples)
    else:
        predictions = examples.withColumn("predicted", F.lit(None).cast("string"))
    return predictions.selectExpr(
        "address", "data_split", "known_category", "predicted AS predicted_category"
    )


def score_category(examples: DataFrame, category: str, model_dir: str) -> DataFrame:
    """Fit and save a one-vs-rest model for `category`, then reload it to score each example.

    Returns `(address, data_split, is_<category>, score)`. If either class is missing from the
    training data, no model is fitted and every score is 0.5.
    """
    is_positive = F.col("known_category") == category
    training = _select_training_rows(
        examples.withColumn("class", is_positive.cast("string"))
    )
    class_counts = _count_by_class(training, limit=2)
    score = F.lit(0.5)
    if len(class_counts) == 2:
        _fit_random_forest(training, class_counts).stages[0].save(model_dir)
        examples = RandomForestClassificationModel.load(model_dir).transform(examples)
        score = vector_to_array("probability")[list(class_counts).index("true")]
    return examples.select(
        "address",
        "data_split",
        is_positive.alias(f"is_{category}"),
        score.alias("score"),
    )


def evaluate_recall(predictions: DataFrame) -> DataFrame:
    """Return `(known_category, test_count, recall)` for the test split of `classify` output."""
    is_correct = F.expr("int(predicted_category <=> known_category)")
    return (
        predictions.filter("data_split = 'test'")
        .groupBy("known_category")
        .agg(F.count("*").alias("test_count"), F.avg(is_correct).alias("recall"))
    )


def evaluate_auc(scores: DataFrame, category: str) -> DataFrame:
    """Return one row `(member_count, other_count, auc)` from the output of `score_category`.

    `auc` is the fraction of positive-negative test pairs in which the positive scores higher, with
    ties counting half. It uses a cumulative count over the scores to avoid a cross join.
    """
    is_positive = F.col(f"is_{category}")
    counts_by_score = (
        scores.filter("data_split = 'test'")
        .groupBy("score")
        .agg(
            F.count_if(is_positive).alias("members"),
            F.count_if(~is_positive).alias("others"),
        )
    )
    return with_running_aggregates(
        counts_by_score, [], ["score"], sums={"others_below": F.col("others")}
    ).agg(
        F.sum("members").alias("member_count"),
        F.sum("others").alias("other_count"),
        ratio(
            F.expr("sum(members * (others_below + others / 2))"),
            F.expr("double(sum(members)) * sum(others)"),
        ).alias("auc"),
    )


def _select_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter("data_split = 'train'").select(
        "address", "class", "features"
    )


def _count_by_class(training: DataFrame, limit: int) -> dict[str, int]:
    class_counts = training.groupBy("class").count().orderBy("class").take(limit + 1)
    if len(class_counts) > limit:
        raise ValueError(
            f"the tags name more than {limit} categories; raise max_categories"
        )
    return dict(class_counts)


def _fit_random_forest(
    training: DataFrame, class_counts: Mapping[str, int]
) -> PipelineModel:
    """Fit a random forest with balanced class weights so that minority classes are learned too."""
    classes = list(class_counts)
    row_count = sum(class_counts.values())
    label = (F.array_position(F.lit(classes), F.col("class")) - 1).cast("int")
    class_weights = F.lit([row_count / count for count in class_counts.values()])
    # Bootstrap sampling depends on row position, so partition and sort deterministically.
    sorted_training = (
        training.repartition(ceil(row_count / TRAINING_ROWS_PER_TASK), "address")
        .sortWithinPartitions("address")
        .select("features", label.alias("label"), class_weights[label].alias("weight"))
    )
    forest = RandomForestClassifier(weightCol="weight", **RANDOM_FOREST_PARAMS).fit(
        sorted_training
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    return PipelineModel([forest, label_decoder])
