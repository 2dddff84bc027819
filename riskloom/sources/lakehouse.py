"""Storage layout of a lakehouse's tables and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.operators.hot_keys import join_materialized
from riskloom.schemas import GOLD, SCORES, SILVER
from riskloom.scratch import create_scratch_folder
from riskloom.sources.feeds import FEEDS
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import Table

_TAG = StructField("source_tag", StringType())

# Schemas of the seven layers, used as a fallback when a layer cannot be read.
LAYER_SCHEMAS = {
    **{
        f"bronze_{feed.name}": StructType([*feed.schema.fields, _TAG]) for feed in FEEDS
    },
    "silver": SILVER,
    "gold": GOLD,
    "scores": SCORES,
    "alerts": SCORES,
}


class Lakehouse:
    """Tables stored in sibling folders under one root, so each can be overwritten independently.

    Without a root, the lakehouse uses scratch storage for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "lakehouse")
        self.bronze = {
            feed: Table(
                spark, f"{self.root}/bronze_{feed.name}", partition_by=[_TAG.name]
            )
            for feed in FEEDS
        }
        self.deliveries = self.table("deliveries")
        self.quarantine = self.table("quarantine")
        self.withdrawn = self.table("withdrawn")
        self.silver = self.table("silver")
        self.gold = self.table("gold")
        self.model = ModelStore(spark, f"{self.root}/model")
        self.metrics = self.table("metrics")
        self.scores = self.table("scores")
        self.alerts = self.table("alerts")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``file_path`` belongs to a withdrawn delivery."""
        if self.withdrawn.latest() is None:
            return df
        salt_by = [to_json(struct("*"))]
        return join_materialized(
            df, self.withdrawn.read(), ["file_path"], salt_by, "left_anti"
        )
