"""Global feature importances and per-prediction feature attribution for random forests."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    collect_list,
    element_at,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
)

from riskloom.models.fitting import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    has_complete_features,
    get_feature_name,
)
from riskloom.sources.model_store import ModelStore

BASE_PROBABILITY_COL = "base_probability"


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's Gini importance, summing the one-hot entries for transaction type."""
    importances = dict.fromkeys(MODEL_FEATURES, 0.0)
    for index, importance in enumerate(model.stages[-1].featureImportances.toArray()):
        importances[get_feature_name(index)] += float(importance)
    return importances


def attribute_scores(
    store: ModelStore, model: PipelineModel, features_df: DataFrame
) -> DataFrame:
    """Decompose the saved forest's score for each distinct row into a baseline and feature contributions.

    Along each decision path, the change in fraud rate at a split is attributed to the split
    feature. ``BASE_PROBABILITY_COL`` and the contributions in the ``pushes`` map sum to the
    fraud probability.
    """
    *feature_stages, forest = model.stages
    num_trees = forest.getNumTrees
    encoded_df = PipelineModel(feature_stages).transform(
        features_df.filter(has_complete_features())
    )
    row_leaves_df = forest.transform(encoded_df, {forest.leafCol: "_leaves"}).select(
        *features_df.columns,
        posexplode(vector_to_array("_leaves")).alias("_tree", "_leaf"),
    )
    contributions = [F.sum(f"_push_{name}") / num_trees for name in MODEL_FEATURES]
    return (
        row_leaves_df.join(_compute_leaf_contributions(store), ["_tree", "_leaf"])
        .groupBy(*features_df.columns)
        .agg(
            (F.sum("_root_rate") / num_trees).alias(BASE_PROBABILITY_COL),
            map_from_arrays(lit(list(MODEL_FEATURES)), array(*contributions)).alias(
                "pushes"
            ),
        )
    )


def _compute_leaf_contributions(store: ModelStore) -> DataFrame:
    """Compute the root fraud rate and per-feature contributions for each tree and leaf.

    MLlib assigns saved node IDs in preorder and indexes leaves in the same order.
    """
    nodes_location = store.current() / "stages/*RandomForest*/data"
    nodes_df = store.spark.read.parquet(nodes_location.path).selectExpr(
        "treeID AS _tree",
        "nodeData.id AS id",
        "nodeData.rightChild AS right_child",
        f"least(nodeData.split.featureIndex, {len(NUMERIC_FEATURES)}) AS input",
        "coalesce(try_divide(nodeData.impurityStats[1],"
        " nodeData.impurityStats[0] + nodeData.impurityStats[1]), 0d) AS rate",
    )
    tree_window = Window.partitionBy("_tree")
    node = struct("id", "right_child", "input", "rate")
    leaves_df = nodes_df.withColumn(
        "tree", array_sort(collect_list(node).over(tree_window))
    )
    leaves_df = leaves_df.filter("right_child < 0")
    # In preorder, the left child is at parent ID + 1 and the right subtree starts at right_child.
    path_sql = """aggregate(sequence(1, 30), array(tree[0]), (path, level) -> CASE
        WHEN path[0].id = id THEN path
        WHEN id >= path[0].right_child THEN array_prepend(path, tree[path[0].right_child])
        ELSE array_prepend(path, tree[path[0].id + 1]) END)"""
    deltas_sql = "transform(path, (node, n) -> if(node.input = {0}, path[n - 1].rate - node.rate, 0d))"
    contribution_sql = f"aggregate({deltas_sql}, 0d, (total, move) -> total + move)"
    return leaves_df.select("_tree", "id", expr(path_sql).alias("path")).select(
        "_tree",
        (row_number().over(tree_window.orderBy("id")) - 1.0).alias("_leaf"),
        element_at("path", -1)["rate"].alias("_root_rate"),
        *(
            expr(contribution_sql.format(i)).alias(f"_push_{name}")
            for i, name in enumerate(MODEL_FEATURES)
        ),
    )
