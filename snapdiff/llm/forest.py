"""Random forest trained with MLlib and scored in Python tasks, so a scan needs only one pass over the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from snapdiff.sources.scratch import new_scratch_path

# Tree node layout. A leaf's child indices point to itself. ``share`` is the node's fraction of positive examples.
NODE_DTYPE = np.dtype(
    [
        ("is_root", bool),
        ("feature", int),
        ("threshold", float),
        ("left", int),
        ("right", int),
        ("share", float),
    ]
)


def fit_forest(
    spark: SparkSession,
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
) -> np.ndarray:
    """Train a binary random forest and return its nodes as a flat array. ``labels`` must contain both 0 and 1."""
    train_df = spark.createDataFrame(
        pa.table({"features": features.tolist(), "label": labels.astype(float)})
    )
    train_df = train_df.coalesce(1).withColumn("features", array_to_vector("features"))
    model_path = new_scratch_path(spark, "forest")
    RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=0
    ).fit(train_df).save(model_path)

    model_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "IF(leftChild < 0, id, leftChild) AS left",
        "IF(rightChild < 0, id, rightChild) AS right",
        "impurityStats[1] / (impurityStats[0] + impurityStats[1] + 1e-12) AS share",
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = np.zeros(table.num_rows, NODE_DTYPE)
    local_node_ids = table["id"].to_numpy()
    nodes["is_root"] = local_node_ids == 0
    for name in ("feature", "threshold", "share"):
        nodes[name] = table[name].to_numpy()
    for name in ("left", "right"):
        nodes[name] = table[name].to_numpy() + np.arange(len(nodes)) - local_node_ids
    return nodes


def predict_forest_probability(nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Predict the probability of label 1 for each feature row by averaging leaf probabilities across trees."""
    row_indices = np.arange(len(features))[:, None]
    node_indices = np.tile(np.flatnonzero(nodes["is_root"]), (len(features), 1))
    while (nodes["left"][node_indices] != node_indices).any():
        goes_left = (
            features[row_indices, nodes["feature"][node_indices]]
            <= nodes["threshold"][node_indices]
        )
        node_indices = np.where(
            goes_left, nodes["left"][node_indices], nodes["right"][node_indices]
        )
    return nodes["share"][node_indices].mean(axis=1)
