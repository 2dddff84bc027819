"""Cluster fraud into account rings and geographic regions using connected components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct

from riskloom.functions.geo import tile_index
from riskloom.functions.risk import is_fraud
from riskloom.jobs import job
from riskloom.operators.components import symmetrize_edges, connected_components
from riskloom.operators.joins import with_group_aggregates
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

# Edges are undirected, so offsets to four of a tile's eight neighbours cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_fraud_rings(wallet_txns: DataFrame) -> DataFrame:
    """Return the ring ID, ring size and degree of each account in the fraudulent-transfer graph."""
    edges = materialize(
        wallet_txns.filter(
            "txn_type = 'TRANSFER' AND is_fraud = 1 AND name_orig <> name_dest"
        )
        .selectExpr(
            "least(name_orig, name_dest) AS one",
            "greatest(name_orig, name_dest) AS other",
        )
        .distinct()
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("partners"))
    members = with_group_aggregates(
        connected_components(edges),
        ["component"],
        [count("*").alias("ring_size")],
        ["node"],
    )
    return members.join(degrees, "node").selectExpr(
        "node AS account", "component AS ring_id", "ring_size", "partners"
    )


def find_fraud_regions(payments: DataFrame) -> DataFrame:
    """Assign each map tile containing fraud to a connected region of adjacent tiles."""
    merchant_tile = _tile_struct(
        tile_index(col("merch_lat")), tile_index(col("merch_long"))
    )
    tiles = materialize(
        payments.filter(is_fraud())
        .dropna(subset=["merch_lat", "merch_long"])
        .groupBy(merchant_tile.alias("node"))
        .agg(count("*").alias("frauds"))
    )
    neighbours = [
        _tile_struct(col("node.lat") + lat_offset, col("node.lon") + lon_offset)
        for lat_offset, lon_offset in _NEIGHBOUR_OFFSETS
    ]
    edges = tiles.select("node", explode(array(*neighbours)).alias("neighbour")).join(
        tiles.select(col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    tile_components = tiles.join(connected_components(edges), "node", "left")
    aggregations = [
        count("*").alias("region_tiles"),
        F.sum("frauds").alias("region_frauds"),
    ]
    return with_group_aggregates(
        tile_components.withColumn("region", coalesce("component", "node")),
        ["region"],
        aggregations,
        ["node"],
    ).selectExpr(
        "node.lat AS tile_lat",
        "node.lon AS tile_lon",
        "frauds",
        "region.lat AS region_lat",
        "region.lon AS region_lon",
        "region_tiles",
        "region_frauds",
    )


@job
def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mobile-money accounts connected by fraudulent transfers into rings."""
    return find_fraud_rings(read_input(spark, data_dir, "wallet_txns"))


@job
def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent map tiles containing card fraud into regions."""
    return find_fraud_regions(read_input(spark, data_dir, "txn_history"))


def _tile_struct(lat: Column, lon: Column) -> Column:
    return struct(lat.alias("lat"), lon.alias("lon"))
