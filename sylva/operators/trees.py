"""Classification trees and random forests, their nodes tables and votes.

Training uses ``pyspark.ml``: split candidates come from per-feature
histograms (at most ``max_bins`` bins) aggregated across the cluster, so a
fit reads the training rows a few times per tree level and never gathers
them.  Every feature is treated as continuous; ``x <= threshold`` goes
left; a leaf predicts its majority (bootstrap-weighted) training label.
Labels are the class values themselves (1..7 fit in 8 classes), so
predictions never need mapping back.

A forest's own ``transform`` averages class probabilities; ``forest_predict``
instead lets every tree vote its leaf label and takes the plurality, ties to
the smallest label, all as JVM-side column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import checkpoint_dir, task_count, work_dir

def _ml_input(samples: DataFrame, features: str = "features") -> DataFrame:
    return samples.select("*", array_to_vector(F.col(features)).alias("_vec"),
                          F.col("label").cast("double").alias("_label"))


def _dealt(train: DataFrame) -> DataFrame:
    """Training rows in tasks of bounded size: a fit keeps each task's rows in memory as one block.

    Rows of a small table, which need no more tasks than there are cores, stay where they are.
    """
    tasks = task_count(train)
    return train.repartition(tasks, "id") if tasks > train.sparkSession.sparkContext.defaultParallelism else train


def tree_fit(train: DataFrame, max_depth: int = 15, max_bins: int = 32, impurity: str = "gini",
             seed: int = 0) -> DecisionTreeClassificationModel:
    """One binary classification tree on (label, features)."""
    checkpoint_dir(train.sparkSession)
    dt = DecisionTreeClassifier(featuresCol="_vec", labelCol="_label", maxDepth=max_depth,
                                maxBins=max_bins, impurity=impurity, seed=seed,
                                cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512)
    return dt.fit(_ml_input(_dealt(train)))


def forest_fit(train: DataFrame, num_trees: int = 20, max_depth: int = 18, max_bins: int = 32,
               impurity: str = "gini", feature_subset: str = "sqrt",
               seed: int = 0, weight_col: str | None = None) -> RandomForestClassificationModel:
    """Bagged trees; ``sqrt`` tries ceil(sqrt(d)) features at each node (8 of 54).

    Weights, if any, count in the splits and in what a leaf predicts.
    """
    checkpoint_dir(train.sparkSession)
    rf = RandomForestClassifier(featuresCol="_vec", labelCol="_label", numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                featureSubsetStrategy=feature_subset, seed=seed,
                                cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf.fit(_ml_input(_dealt(train)))


def save_model(model, path: str, labels: list[int] | None = None) -> None:
    """Store a fitted tree or forest, with the labels it can predict."""
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    kind = "forest" if isinstance(model, RandomForestClassificationModel) else "tree"
    meta = {"kind": kind, "labels": sorted(labels) if labels is not None else None}
    spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1).write.text(f"{path}/labels")


def load_model(spark: SparkSession, path: str):
    """Load a model stored by ``save_model``: (model, labels)."""
    meta = json.loads(spark.read.text(f"{path}/labels").collect()[0][0])
    cls = RandomForestClassificationModel if meta["kind"] == "forest" else DecisionTreeClassificationModel
    return cls.load(f"{path}/model"), meta["labels"]


def nodes_table(model, path: str | None = None) -> DataFrame:
    """One row per node of every tree (tree_id, node_id, split, prediction, n).

    Read from the stored model, whose data folder holds one Parquet row per
    node; leaves have null split fields.
    """
    spark = SparkSession.active()
    path = path or work_dir(spark, "tree_model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree_id"), "*")
    leaf = F.col("leftChild") < 0
    return data.select(
        F.col("tree_id").cast("int"),
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf, F.get(F.col("split.leftCategoriesOrThreshold"), 0)).cast("double").alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_id"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.col("rawCount").cast("bigint").alias("n"),
    )


def tree_predict(model: DecisionTreeClassificationModel, samples: DataFrame,
                 keep: list[str] | None = None) -> DataFrame:
    """id, label, prediction: the label of the leaf each row reaches."""
    m = model.copy()
    m.setPredictionCol("_pred").setRawPredictionCol("").setProbabilityCol("")
    out = m.transform(_ml_input(samples))
    return out.select("id", "label", *(keep or []), F.col("_pred").cast("int").alias("prediction"))


def plurality(votes: Column) -> Column:
    """Most frequent value of an integer array; ties to the smallest value."""
    tallies = F.transform(F.array_distinct(votes), lambda v: F.struct(
        F.size(F.filter(votes, lambda p: p == v)).alias("c"), (-v).alias("neg")))
    return (-F.array_max(tallies).getField("neg")).cast("int")


def forest_votes(model: RandomForestClassificationModel, samples: DataFrame) -> DataFrame:
    """``samples`` with ``votes``: one leaf label per tree, in tree order."""
    df = _ml_input(samples)
    names = []
    for i, tree in enumerate(model.trees):
        t = tree.copy()
        name = f"_tree_{i}"
        t.setFeaturesCol("_vec").setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
        df = t.transform(df)
        names.append(name)
    return df.withColumn("votes", F.array(*[F.col(c).cast("int") for c in names])).drop(*names)


def forest_predict(model: RandomForestClassificationModel, samples: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """id, label, prediction by hard vote over the trees."""
    voted = forest_votes(model, samples)
    return voted.select("id", "label", *(keep or []), plurality(F.col("votes")).alias("prediction"))


def leaf_counts(model: DecisionTreeClassificationModel, samples: DataFrame) -> DataFrame:
    """``leaf, label, n``: rows of each label in each leaf, leaves numbered from left to right."""
    m = model.copy()
    m.setLeafCol("_leaf").setRawPredictionCol("").setProbabilityCol("")
    return m.transform(_ml_input(samples)).groupBy(
        F.col("_leaf").cast("int").alias("leaf"), "label").agg(F.count(F.lit(1)).alias("n"))


def _labels_by_depth(nodes: DataFrame, depths: list[int]) -> list[np.ndarray]:
    """What each leaf of each tree predicts once the tree is cut at each depth: one row per leaf, one column per depth.

    Node ids count a parent, then its left and its right subtree.  The last node up
    to a leaf that is no deeper than the cut is therefore where the cut tree ends.
    """
    none = F.lit(-1)
    table = nodes.select("tree_id", "node_id", F.coalesce("left_id", none), F.coalesce("right_id", none), "prediction").toArrow()
    table = np.stack([column.to_numpy() for column in table.columns])
    tree, _, *columns = table[:, np.lexsort(table[1::-1])]
    labels = []
    for left, right, prediction in zip(*(np.split(c, np.flatnonzero(np.diff(tree)) + 1) for c in columns)):
        depth, level, front = np.zeros(len(left), int), 0, np.zeros(1, int)
        while len(front):
            depth[front] = level
            front = np.concatenate([side[front[left[front] >= 0]] for side in (left, right)])
            level += 1
        ends = [np.maximum.accumulate(np.where(depth <= d, np.arange(len(left)), 0)) for d in depths]
        labels.append(prediction[np.stack(ends, 1)][left < 0])
    return labels


def forest_predict_by_depth(model: RandomForestClassificationModel, nodes: DataFrame, samples: DataFrame,
                            depths: list[int]) -> DataFrame:
    """id, label, predictions: by hard vote over the trees cut at each depth, in the order of ``depths``.

    A node's split does not depend on how deep the trees may grow, so a cut forest
    is one that a smaller maximum depth gives.  ``nodes`` is the model's nodes table.
    """
    labels = _labels_by_depth(nodes, depths)
    first = np.cumsum([0, *map(len, labels[:-1])])
    table = samples.sparkSession.sparkContext.broadcast(np.concatenate(labels))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.unique(table.value)
        for batch in batches:
            leaves = batch.column("leaves").flatten().to_numpy().astype(int).reshape(-1, len(first))
            votes = table.value[leaves + first]
            # The first of equal counts is that of the smallest label.
            most = np.stack([(votes == c).sum(1) for c in classes]).argmax(0)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * votes.shape[2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(classes[most].astype(np.int32).reshape(-1)))],
                ["id", "label", "predictions"])

    m = model.copy()
    m.setLeafCol("_leaves").setRawPredictionCol("").setProbabilityCol("")
    reached = m.transform(_ml_input(samples)).select(
        F.col("id").cast("long"), F.col("label").cast("int"), vector_to_array("_leaves").alias("leaves"))
    return reached.mapInArrow(vote, "id long, label int, predictions array<int>")


def depth_sweep(model: DecisionTreeClassificationModel, nodes: DataFrame, train: DataFrame, test: DataFrame,
                depths: list[int]) -> list[tuple]:
    """Scores of one deep tree cut at each depth: depth, n_train, right training rows, n_test, right test rows.

    A node's split does not depend on how deep the tree may grow, so a cut tree is
    the one that a smaller maximum depth gives.  Rows are read once, to be counted
    per leaf and label; only those counts and the nodes, both bounded by the
    tree's size, reach the driver.
    """
    (labels,), scores = _labels_by_depth(nodes, depths), []
    for rows in (train, test):
        counts = leaf_counts(model, rows).toPandas()
        leaf, label, n = (counts[c].to_numpy(int) for c in ("leaf", "label", "n"))
        scores.append((int(n.sum()), ((labels[leaf] == label[:, None]) * n[:, None]).sum(0).tolist()))
    (n_train, right_train), (n_test, right_test) = scores
    return [(d, n_train, a, n_test, b) for d, a, b in zip(depths, right_train, right_test)]
