"""Jobs that train, evaluate and apply survival models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from purser.operators import forest, splits, validation
from purser.operators.baseline import predict_by_group
from purser.operators.families import BoostedSettings, LogisticSettings, odds_ratios
from purser.operators.features import build_features
from purser.operators.fills import FillValues
from purser.operators.forest import ForestSettings
from purser.operators.line_checks import route_lines, get_valid_rows
from purser.operators.model import SurvivalModel
from purser.operators.rule_tree import fit_rule_tree
from purser.plans import stages
from purser.reporting import print_report
from purser.sources.manifests import Manifests
from purser.sources.submissions import write_submission
from purser.sources.tables import (
    create_literal_table,
    read_table,
    read_test,
    read_train,
)
from purser.sources.versions import publish_table
from purser.workspace import materialize, repartition_if_small, get_default_output_dir

SEARCH_GRID = tuple(
    ForestSettings(num_trees, max_depth)
    for num_trees in (20, 100)
    for max_depth in (5, 10)
)
FAMILIES = {
    "forest": ForestSettings(),
    "logistic": LogisticSettings(),
    "boosted": BoostedSettings(),
}


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training and validation splits of the labelled data and return each row's split.

    The 20% holdout is deterministic, and duplicate rows of a passenger stay in the same split.
    """
    base_dir = output_dir or get_default_output_dir(spark, "split", data_dir)
    split_df = splits.with_side(read_train(spark, data_dir))
    published_df = publish_table(split_df, f"{base_dir}/holdout", "side")
    return published_df.select("passenger_id", "survived", "side")


def group_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set using the training survival rate for each passenger's class and sex."""
    predictions_df = predict_by_group(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    return predictions_df.select(
        "passenger_id", "survival_rate", col("majority").alias("survived")
    )


def train_and_evaluate_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a random forest on a 20% holdout, then refit it on all rows and save it.

    Fill values are fitted before the split; the evaluated model's category indexes and trees use
    only the training split. Only labelled rows with all numeric features are fitted or evaluated.
    """
    base_dir = output_dir or get_default_output_dir(spark, "train", data_dir)
    _, metrics_df = stages.train(read_train(spark, data_dir), base_dir)
    return metrics_df


def score_and_write_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with the final forest and write the submission."""
    base_dir = output_dir or get_default_output_dir(spark, "score", data_dir)
    model = SurvivalModel.fit(read_train(spark, data_dir))
    return stages.submit(model, read_test(spark, data_dir), base_dir)


def write_complete_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a submission for all passengers, using the group majority label for unscorable rows."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    scored_df = SurvivalModel.fit(train_df).score_all(
        predict_by_group(test_df, train_df), keep=["passenger_id", "majority"]
    )
    labels_df = scored_df.select(
        "passenger_id", coalesce("prediction", "majority").alias("survived")
    )
    base_dir = output_dir or get_default_output_dir(spark, "complete", data_dir)
    return write_submission(materialize(labels_df), f"{base_dir}/complete_submission")


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the final model, then return votes, probability and label per passenger."""
    base_dir = output_dir or get_default_output_dir(spark, "saved", data_dir)
    SurvivalModel.fit(read_train(spark, data_dir)).save(f"{base_dir}/model")
    model = SurvivalModel.load(spark, f"{base_dir}/model")
    return model.score(repartition_if_small(read_test(spark, data_dir)))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction and the true label for each validation row."""
    return validation.predict_holdout(read_train(spark, data_dir))


def forest_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with the class-and-sex majority baseline to show where it does better."""
    return validation.compare_with_baseline(read_train(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the thirteen features by their importance in the final forest."""
    importances = forest.get_feature_importances(
        SurvivalModel.fit(read_train(spark, data_dir)).classifier
    )
    ranked_rows = [
        (*importance, rank)
        for rank, importance in enumerate(importances.items(), start=1)
    ]
    schema = {"feature": "string", "importance": "double", "importance_rank": "int"}
    return create_literal_table(spark, ranked_rows, schema)


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest with 3-fold cross-validation, without leakage from held-out rows."""
    return validation.cross_validate(read_train(spark, data_dir))


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over two tree counts and two depths, and flag the best combination."""
    return validation.compare_settings(read_train(spark, data_dir), SEARCH_GRID)


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics per elimination step, flagging the smallest acceptable feature set.

    Each step drops the least important feature and refits, until the validation AUC falls.
    """
    return validation.eliminate_features(read_train(spark, data_dir))


def select_model_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the forest, logistic regression and boosted trees; save and submit the best model.

    All are evaluated on the same split. The family with the highest AUC is refitted on all rows.
    """
    base_dir = output_dir or get_default_output_dir(spark, "family", data_dir)
    manifests = Manifests(read_train(spark, data_dir), read_test(spark, data_dir))
    print_report(
        "\n".join(f"{family}: {settings}" for family, settings in FAMILIES.items())
    )
    model, comparison_df = validation.choose_family(manifests.train, FAMILIES)
    counts = stages.promote(model, comparison_df, manifests, base_dir)
    is_best = col("is_best").cast("long")
    return comparison_df.withColumns(
        {
            "submitted_rows": is_best * counts.total,
            "predicted_survived": is_best * counts.predicted_survived,
        }
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with newly ingested labelled lines, and promote the challenger only if it is better.

    Invalid lines are quarantined. The winning model is refitted on all its rows, saved with the
    comparison metrics, and used to write the submission.
    """
    base_dir = output_dir or get_default_output_dir(spark, "retrain", data_dir)
    manifests = Manifests(read_train(spark, data_dir), read_test(spark, data_dir))
    train_lines_df = read_table(spark, data_dir, "manifest_lines").filter(
        col("dataset") == "train"
    )
    routed_df = publish_table(
        route_lines(repartition_if_small(train_lines_df)),
        f"{base_dir}/lines",
        "destination",
    )
    model, comparison_df = validation.challenge(
        manifests.train, get_valid_rows(routed_df, "train")
    )
    counts = stages.promote(model, comparison_df, manifests, base_dir)
    return comparison_df.withColumn(
        "submitted_rows", col("is_winner").cast("long") * counts.total
    )


def export_portable_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the final forest as a standard ``PipelineModel`` and a node table; return the table."""
    base_dir = output_dir or get_default_output_dir(spark, "portable", data_dir)
    model = SurvivalModel.fit(read_train(spark, data_dir))
    path = model.save(
        f"{base_dir}/model", nodes=forest.build_node_table(spark, model.classifier)
    )
    print_report(f"PipelineModel written to {path}/pipeline, its nodes to {path}/nodes")
    return spark.read.parquet(f"{path}/nodes")


def explain_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each predicted survival probability into a base rate and feature contributions."""
    model = SurvivalModel.fit(read_train(spark, data_dir))
    features_df = build_features(
        repartition_if_small(read_test(spark, data_dir)), model.fills
    )
    return forest.explain(model.classifier, features_df, ["passenger_id"])


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival odds ratios per category and per standard deviation of numeric features."""
    train_df = read_train(spark, data_dir)
    return odds_ratios(
        materialize(build_features(train_df, FillValues.learn(train_df)))
    )


def survival_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact decision tree of depth five that explains survival with interpretable rules.

    Rows matching the split condition of node n go to node 2n, others to 2n + 1. Leaves have no split.
    """
    train_df = read_train(spark, data_dir)
    return fit_rule_tree(build_features(train_df, FillValues.learn(train_df)))
