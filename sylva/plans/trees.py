"""Decision-tree and random-forest jobs.

Standard settings: a seeded 70/30 hash split (seed 0), gini impurity, 32
bins; one tree of depth 15, or 20 trees of depth 18 with 8 candidate
features per node, scored by hard vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.layout import FEATURE_COLUMNS, feature_array
from sylva.operators import trees
from sylva.operators.importance import accuracy_lost, shuffled_variants
from sylva.operators.metrics import accuracy
from sylva.operators.samples import one_per_plot
from sylva.plans.common import SEED, TREE_ROWS, TREE_WEIGHTS, samples, split_samples, store
from sylva.plans.sqltext import CSV_CHECKED_CTES
from sylva.session import read_spread_table, read_table, work_dir
from sylva.sources import delimited, feed
from sylva.sources.text import read_text_lines, write_text_lines

TREE_DEPTH = 15
FOREST_DEPTH = 18
FOREST_TREES = 20
SWEEP_DEPTHS = list(range(5, 21))


def _sample_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = store(samples(spark, data_dir).select("id", "label", "features"), "samples")
    return split_samples(s, TREE_WEIGHTS, SEED)


def _fit_tree(train: DataFrame):
    return trees.tree_fit(train, TREE_DEPTH, seed=SEED)


def _fit_forest(train: DataFrame):
    return trees.forest_fit(train, FOREST_TREES, FOREST_DEPTH, seed=SEED)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tree on the 70% training samples; its nodes table, stored."""
    train, _ = _sample_split(spark, data_dir)
    model = _fit_tree(train)
    return store(trees.nodes_table(model, work_dir(spark, "tree_model")), "tree_nodes")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted tree on the 30% test samples, stored."""
    train, test = _sample_split(spark, data_dir)
    return store(trees.tree_predict(_fit_tree(train), test), "tree_predictions")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the 70% training samples; all trees' nodes, stored."""
    train, _ = _sample_split(spark, data_dir)
    model = _fit_forest(train)
    return store(trees.nodes_table(model, work_dir(spark, "forest_model")), "forest_nodes")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-vote predictions of the forest on the 30% test samples, stored."""
    train, test = _sample_split(spark, data_dir)
    return store(trees.forest_predict(_fit_forest(train), test), "forest_predictions")


def _first_rows(spark: SparkSession, data_dir: str, n: int = TREE_ROWS) -> DataFrame:
    lines = read_spread_table(spark, data_dir, "plot_lines")
    rows = delimited.first_valid_csv(lines, n, quarantine=lambda e: store(e, "csv_quarantine"))
    return rows.select("id", "label", "features")


def prepare_libsvm_text(spark: SparkSession, data_dir: str, n: int = TREE_ROWS) -> DataFrame:
    """The first n valid CSV lines as LIBSVM text, written in id order."""
    lines = store(feed.format_libsvm(_first_rows(spark, data_dir, n)), "libsvm_rows")
    write_text_lines(lines, work_dir(spark, "libsvm_text"))
    return lines


def _libsvm_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 20,000 valid lines as LIBSVM, read the folder back."""
    path = work_dir(spark, "libsvm_input")
    write_text_lines(feed.format_libsvm(_first_rows(spark, data_dir)), path)
    return store(feed.read_libsvm(read_text_lines(spark, path)), "libsvm_samples")


def _score_tree(train: DataFrame, test: DataFrame) -> DataFrame:
    model = _fit_tree(train)
    spark = train.sparkSession
    store(trees.nodes_table(model, work_dir(spark, "tree_model")), "tree_nodes")
    preds = store(trees.tree_predict(model, test), "tree_predictions")
    return store(accuracy(preds), "tree_score")


def _score_forest(train: DataFrame, test: DataFrame) -> DataFrame:
    model = _fit_forest(train)
    spark = train.sparkSession
    store(trees.nodes_table(model, work_dir(spark, "forest_model")), "forest_nodes")
    preds = store(trees.forest_predict(model, test), "forest_predictions")
    return store(accuracy(preds), "forest_score")


def tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tree job: first 20,000 valid CSV lines to holdout accuracy."""
    return _score_tree(*split_samples(_libsvm_round_trip(spark, data_dir), TREE_WEIGHTS, SEED))


def forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forest job: first 20,000 valid CSV lines to hard-vote accuracy."""
    return _score_forest(*split_samples(_libsvm_round_trip(spark, data_dir), TREE_WEIGHTS, SEED))


def _feed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_spread_table(spark, data_dir, "feed_lines").where(F.col("fmt") == "libsvm")
    return store(feed.read_libsvm(lines, lambda e: store(e, "libsvm_quarantine")), "feed_libsvm_samples")


def tree_test_from_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree scoring job over the delivered LIBSVM feed."""
    return _score_tree(*split_samples(_feed_samples(spark, data_dir), TREE_WEIGHTS, SEED))


def forest_test_from_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest scoring job over the delivered LIBSVM feed."""
    return _score_forest(*split_samples(_feed_samples(spark, data_dir), TREE_WEIGHTS, SEED))


def forest_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest job's model, save it with its labels, reload and score.

    The scoring step sees only the stored folder.
    """
    train, test = split_samples(_libsvm_round_trip(spark, data_dir), TREE_WEIGHTS, SEED)
    model = _fit_forest(train)
    labels = [r[0] for r in train.select("label").distinct().collect()]
    path = work_dir(spark, "saved_forest")
    trees.save_model(model, path, labels)
    return store(score_with_saved_forest(spark, path, test), "saved_forest_predictions")


def score_with_saved_forest(spark: SparkSession, path: str, samples_df: DataFrame) -> DataFrame:
    """Score samples with a forest stored by ``save_model``."""
    model, _ = trees.load_model(spark, path)
    return trees.forest_predict(model, samples_df)


def attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy that the forest loses when one attribute's values are shuffled among the rows; stored."""
    train, test = _sample_split(spark, data_dir)
    variants = store(shuffled_variants(test, SEED), "shuffled_samples")
    return store(accuracy_lost(trees.forest_predict(_fit_forest(train), variants, keep=["attribute"])), "importance")


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test accuracy of the tree for every maximum depth from 5 to 20; stored."""
    train, test = _sample_split(spark, data_dir)
    model = trees.tree_fit(train, SWEEP_DEPTHS[-1], seed=SEED)
    nodes = store(trees.nodes_table(model), "deep_tree_nodes")
    rows = [(depth, right / n if n else None, n_test, right_test, right_test / n_test if n_test else None)
            for depth, n, right, n_test, right_test in trees.depth_sweep(model, nodes, train, test, SWEEP_DEPTHS)]
    return store(spark.createDataFrame(
        rows, "max_depth INT, train_accuracy DOUBLE, n_test BIGINT, n_correct BIGINT, accuracy DOUBLE"), "depth_scores")


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose label a forest trained on the other half of them contradicts.

    A sample is suspect if more than half of the trees agree on another label;
    those go to a review table of their own.
    """
    s = store(samples(spark, data_dir).select("id", "label", "features"), "samples")
    halves = split_samples(s, (0.5, 0.5), SEED)
    judged = None
    for own, other in (halves, halves[::-1]):
        votes = trees.forest_votes(trees.forest_fit(other, FOREST_TREES, FOREST_DEPTH, seed=SEED), own)
        judged = votes if judged is None else judged.unionByName(votes)
    named = judged.select("id", "label", "votes", trees.plurality(F.col("votes")).alias("prediction"))
    count = "CAST(size(filter(votes, v -> v = {})) AS int)"
    checked = store(named.selectExpr(
        "id", "label", "prediction", f"{count.format('prediction')} AS votes", f"{count.format('label')} AS label_votes"
    ).withColumn("suspect", (F.col("prediction") != F.col("label")) & (F.col("votes") > FOREST_TREES // 2)), "judged_labels")
    store(checked.where("suspect"), "labels_to_review")
    return checked


def cover_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover type of every plot: as recorded, or else as the forest predicts; stored with the model.

    Plots that lack a feature have no prediction.
    """
    train, _ = _sample_split(spark, data_dir)
    model = _fit_forest(train)
    trees.save_model(model, work_dir(spark, "cover_map_forest"), [r[0] for r in train.select("label").distinct().collect()])
    table = read_table(spark, data_dir, "plots")
    plots = one_per_plot(table.select("plot_id", "site_id", "cover_type", *FEATURE_COLUMNS), table)
    rows = store(plots.select(F.col("plot_id").cast("bigint").alias("id"), F.col("site_id").cast("bigint").alias("site_id"),
                              F.col("cover_type").cast("int").alias("label"), feature_array().alias("features")), "all_plots")
    whole = F.forall("features", lambda x: x.isNotNull())
    predicted = trees.forest_predict(model, rows.where(whole), keep=["site_id"]).unionByName(
        rows.where(~whole).select("id", "label", "site_id", F.lit(None).cast("int").alias("prediction")))
    return store(predicted.select("id", "site_id", "label", "prediction",
                                  F.coalesce("label", "prediction").alias("cover_type")), "cover_map")


# Reference SQL: LIBSVM lines of the first 20,000 valid CSV lines.
PREPARE_LIBSVM_TEXT_SQL = f"""WITH {CSV_CHECKED_CTES}
SELECT id, label::VARCHAR || ' ' || array_to_string(list_transform(range(1, 55),
         lambda j: j::VARCHAR || ':' || trunc(features[j])::BIGINT::VARCHAR), ' ') AS line
FROM csv_samples WHERE id < 20000"""
