"""Prune a fitted random forest to a smaller maximum depth."""

from pyspark.ml.classification import RandomForestClassificationModel as Forest
from pyspark.sql import SparkSession

from riskloom.scratch import own_folder, get_shared_folder
from riskloom.session import create_small_df
from riskloom.sources.storage import Location

_LEAF_NODE_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1}


def prune_forest(spark: SparkSession, forest: Forest, depth: int) -> Forest:
    """Return the forest that the same data and seed would produce at ``depth``, without retraining.

    MLlib grows all trees level by level, so a shallow forest matches the top levels of a deeper one.
    Pruning operates on the saved model, whose size depends only on the tree count and depth.
    """
    with own_folder(Location(spark, get_shared_folder(spark)), "forest") as folder:
        model_path = (folder / "model").path
        nodes_path = (folder / "model/data").path
        forest.copy({forest.maxDepth: depth}).save(model_path)
        nodes_df = spark.read.parquet(nodes_path)
        trees: dict[int, dict[int, dict]] = {}
        for tree, node in nodes_df.collect():
            trees.setdefault(tree, {})[node.id] = node.asDict(recursive=True)
        pruned = [
            (tree, node)
            for tree, nodes in trees.items()
            for node in _prune_subtree(nodes, 0, 0, depth)
        ]
        create_small_df(spark, pruned, nodes_df.schema).coalesce(1).write.parquet(
            nodes_path, "overwrite"
        )
        return Forest.load(model_path)


def _prune_subtree(
    nodes: dict[int, dict], root_id: int, start_id: int, depth: int
) -> list[dict]:
    """Prune a subtree to ``depth`` and renumber its nodes in preorder from ``start_id``.

    Sibling leaves that predict the same class are merged into their parent, as MLlib does after training.
    """
    node = nodes[root_id] | {"id": start_id}
    if not depth or node["leftChild"] < 0:
        return [node | _LEAF_NODE_FIELDS]
    left = _prune_subtree(nodes, node["leftChild"], start_id + 1, depth - 1)
    right = _prune_subtree(
        nodes, node["rightChild"], start_id + 1 + len(left), depth - 1
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | _LEAF_NODE_FIELDS]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
