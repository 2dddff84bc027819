"""Personalised PageRank: a random walk on a directed graph with restarts at seed nodes.

Only relays (nodes with both incoming and outgoing edges) propagate mass between iterations, and in
a payment network few edges connect two relays. Every iteration but the last therefore runs on
those edges alone, and only the last runs on the full graph.

Mass that is not sent along an edge returns to the seeds. To avoid a global sum in each iteration,
a virtual pool node holds the restart mass, which is shared equally among the seeds. It is credited
with the total mass of 1, debited with what each relay sends, and propagates its own mass as the
seeds would. Each iteration is then one join and one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.hot_keys import HotKeys
from riskloom.operators.joins import union_all
from riskloom.scratch import cached, materialize
from riskloom.session import create_small_df

EDGES_PER_SALT_BUCKET = 50_000
_ITERATIONS_PER_PLAN = 5
# Virtual node ids: the restart pool, and a source with a constant mass of 1 that credits the pool.
_POOL, _WHOLE = -1, -2

_MASS_SCHEMA = "id long, lanes long, mass double"
_TRANSITION_SCHEMA = "id long, lane long, target long, target_lanes long, share double"


def random_walk_with_restart(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each ``node`` with its ``is_seed`` flag and ``mass`` after one or more iterations.

    ``edges`` has one row per (``sender``, ``recipient``); ``seeds_recipient`` marks the recipient
    as a seed. The seeds share an initial mass of 1. In each iteration a node sends the fraction
    ``damping`` along its edges and returns the rest to the seeds. Dangling nodes return everything.

    The edges are partitioned once. Edges of high-degree senders are salted into buckets (lanes),
    each with its own copy of the sender's mass, so no task holds more than one bucket of them.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    nodes = materialize(_build_nodes(edges, edges_per_lane))
    num_seeds, num_sending_seeds, num_seed_edges = (
        nodes.filter("is_seed")
        .selectExpr("count(*)", "count_if(degree > 0)", "sum(degree)")
        .first()
    )
    if not num_seeds:
        return nodes.select("node", "is_seed", lit(0.0).alias("mass"))

    relays = nodes.filter("receives AND degree > 0")
    num_pool_buckets = num_seed_edges // edges_per_lane + 1
    pool_transitions = [
        (_WHOLE, 0, _WHOLE, 1, 1.0),
        (_WHOLE, 0, _POOL, num_pool_buckets, 1.0),
        (_POOL, 0, _POOL, num_pool_buckets, -damping * num_sending_seeds / num_seeds),
    ]
    hot_senders = HotKeys(edges, ["sender"])
    relay_edges = hot_senders.join(
        _get_edges_to_relays(edges, relays),
        relays.withColumnRenamed("node", "sender"),
        ["recipient"],
    )
    transitions = _build_transitions(
        relay_edges, relays, damping, num_seeds, num_pool_buckets
    )
    initial_mass = create_small_df(
        spark, [(_POOL, num_pool_buckets, 1.0), (_WHOLE, 1, 1.0)], _MASS_SCHEMA
    )
    mass_df = _propagate_mass(
        initial_mass,
        transitions.union(create_small_df(spark, pool_transitions, _TRANSITION_SCHEMA)),
        iterations - 1,
    )

    def add_restart_mass(pool_mass: Column) -> Column:
        restart_mass = when(col("is_seed"), pool_mass / num_seeds).otherwise(0.0)
        return coalesce("mass", lit(0.0)) + restart_mass

    mass = add_restart_mass(
        mass_df.filter(col("id") == _POOL).agg(F.sum("mass")).scalar()
    )
    mass_per_edge = relays.join(mass_df, "id", "left").select(
        col("node").alias("sender"), (mass * damping / col("degree")).alias("mass")
    )
    incoming_mass = materialize(
        hot_senders.join(edges, mass_per_edge.filter("mass > 0"), ["recipient"])
        .groupBy(col("recipient").alias("node"))
        .agg(F.sum("mass").alias("mass"))
    )
    mass = add_restart_mass(
        incoming_mass.selectExpr("1 - coalesce(sum(mass), 0)").scalar()
    )
    return nodes.join(incoming_mass, "node", "left").select(
        "node", "is_seed", mass.alias("mass")
    )


def _build_nodes(edges: DataFrame, edges_per_lane: int) -> DataFrame:
    """Return each node with a numeric ``id``, out-``degree`` and salt bucket count (``lanes``)."""
    return (
        edges.selectExpr(
            "stack(2, sender, 1, false, recipient, 0, seeds_recipient) AS (node, sends, seeded)"
        )
        .groupBy("node")
        .agg(
            F.sum("sends").alias("degree"),
            (F.min("sends") == 0).alias("receives"),
            bool_or("seeded").alias("is_seed"),
        )
        .withColumn("lanes", floor(col("degree") / edges_per_lane) + 1)
        .withColumn("id", monotonically_increasing_id())
    )


def _get_edges_to_relays(edges: DataFrame, relays: DataFrame) -> DataFrame:
    """Return the edges that end at a relay, with its id as ``target`` and its ``target_lanes``."""
    recipients = relays.selectExpr(
        "node AS recipient", "id AS target", "lanes AS target_lanes"
    )
    return HotKeys(edges, ["recipient"]).join(edges, recipients, ["sender"])


def _build_transitions(
    relay_edges: DataFrame,
    relays: DataFrame,
    damping: float,
    num_seeds: int,
    num_pool_buckets: int,
) -> DataFrame:
    """Build the transitions: the ``share`` of mass sent from (``id``, ``lane``) to ``target``."""
    pool = (lit(_POOL).cast("long"), lit(num_pool_buckets).cast("long"))
    node = (col("id"), col("lanes"))
    target = (col("target"), col("target_lanes"))

    def make_transition(
        src: tuple[Column, Column], dst: tuple[Column, Column], weight: Column
    ) -> Column:
        return struct(
            src[0].alias("id"),
            pmod(xxhash64(col("id"), dst[0]), src[1]).alias("lane"),
            dst[0].alias("target"),
            dst[1].alias("target_lanes"),
            weight.alias("share"),
        )

    weight = damping / col("degree")
    direct = make_transition(node, target, weight)
    from_pool = make_transition(pool, target, weight / num_seeds)
    edge_transitions = when(col("is_seed"), array(direct, from_pool)).otherwise(
        array(direct)
    )
    pool_debit = array(make_transition(node, pool, lit(-damping)))
    return union_all(
        [
            relay_edges.select(inline(edge_transitions)),
            relays.select(inline(pool_debit)),
        ]
    )


def _propagate_mass(
    mass_df: DataFrame, transitions: DataFrame, iterations: int
) -> DataFrame:
    with cached(
        transitions.repartition("id", "lane").sortWithinPartitions("id", "lane")
    ) as cached_transitions:
        for iteration in range(1, iterations + 1):
            mass_df = _step(mass_df, cached_transitions)
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                mass_df = materialize(mass_df)
    return mass_df


def _step(mass_df: DataFrame, transitions: DataFrame) -> DataFrame:
    replicated_mass = mass_df.selectExpr(
        "id", "explode(sequence(0, lanes - 1)) AS lane", "mass"
    )
    return (
        transitions.join(replicated_mass.hint("merge"), ["id", "lane"])
        .groupBy(col("target").alias("id"), col("target_lanes").alias("lanes"))
        .agg(expr("sum(mass * share)").alias("mass"))
    )
