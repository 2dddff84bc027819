"""Trace the flow of funds between mobile-money accounts."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    when,
)

from riskloom.functions.numbers import floor_div, to_int_hundredths
from riskloom.jobs import job
from riskloom.operators.hot_keys import HotKeys, salted_inner_join
from riskloom.operators.random_walk import random_walk_with_restart
from riskloom.scratch import materialize, create_scratch_folder
from riskloom.sources.inputs import read_input

# Funds count as forwarded if they leave an account within this many steps (hours) of arriving.
FORWARDING_WINDOW_STEPS = 24
CASHOUT_MIN_PERCENT = 90
RISK_ITERATIONS = 20
RISK_DAMPING = 0.85

_ARRIVAL_COLUMNS = ["account", "step", "day"]


def match_transfers_to_cashouts(wallet_txns: DataFrame) -> DataFrame:
    """Match each transfer to the recipient's cash-outs of nearly the full amount within 24 hours.

    The join key includes the day and a log-scale amount bucket as well as the account, so only
    close candidates are compared. Skewed keys are salted to distribute the work across tasks.
    """
    payments = materialize(
        wallet_txns.filter("step IS NOT NULL AND amount > 0 AND NOT isnan(amount)")
        .filter("txn_type IN ('TRANSFER', 'CASH_OUT')")
        .select("txn_type", "step", "amount", "name_orig", "name_dest")
        .distinct()
        .withColumn("cents", to_int_hundredths(col("amount")))
    )

    def select_by_type(txn_type: str, *column_names: str) -> DataFrame:
        return (
            payments.filter(col("txn_type") == txn_type)
            .drop("txn_type")
            .toDF(*column_names)
        )

    transfers = select_by_type(
        "TRANSFER", "transfer_step", "transfer_amount", "sender", "account", "sent"
    )
    cashouts = select_by_type(
        "CASH_OUT", "cashout_step", "cashout_amount", "account", "agent", "taken"
    )
    transfer_cents = col("sent")
    cashout_cents = col("taken")
    min_cashout_cents = floor_div(transfer_cents * CASHOUT_MIN_PERCENT + 99, 100)
    transfers = transfers.withColumn(
        "day", _explode_day_and_next("transfer_step")
    ).withColumn(
        "band",
        explode(
            sequence(_amount_bucket(min_cashout_cents), _amount_bucket(transfer_cents))
        ),
    )
    cashouts = cashouts.withColumns(
        {"day": _day("cashout_step"), "band": _amount_bucket(cashout_cents)}
    )
    delay = col("cashout_step").cast("long") - col("transfer_step")
    return (
        salted_inner_join(transfers, cashouts, ["account", "day", "band"])
        .filter(
            delay.between(0, FORWARDING_WINDOW_STEPS)
            & cashout_cents.between(min_cashout_cents, transfer_cents)
        )
        .select(
            *("sender", "account", "agent"),
            *("transfer_step", "cashout_step", "transfer_amount", "cashout_amount"),
        )
    )


def trace_fraud_flows(wallet_txns: DataFrame) -> DataFrame:
    """Return the earliest step and minimum hops per account reachable from a fraudulent transfer.

    Runs a breadth-first search over arrivals, i.e. (account, step) pairs, rather than accounts,
    because a later arrival can reach transfers that an earlier one cannot. Each hop's frontier is
    written to Parquet, which also truncates the lineage. The search covers only candidate edges:
    the few transfers sent shortly after their sender received one. Each hop filters the candidate
    edges and visited arrivals to the days reachable from its frontier.
    """
    spark = wallet_txns.sparkSession
    transfers = materialize(
        wallet_txns.filter(
            "txn_type = 'TRANSFER' AND step IS NOT NULL AND name_orig <> name_dest"
        )
        .groupBy("name_orig", col("name_dest").alias("account"), "step")
        .agg(bool_or(col("is_fraud") == 1).alias("fraudulent"))
        .withColumn("day", _day("step"))
    )
    hot_keys = HotKeys(transfers, ["name_orig", "day"])
    scratch_dir = create_scratch_folder(spark, "trails")
    forwarded = _find_onward_transfers(transfers, transfers, hot_keys).hint(
        "rebalance", "day"
    )
    forwarded.write.partitionBy("day").parquet(f"{scratch_dir}/relays")
    candidate_edges = spark.read.schema(forwarded.schema).parquet(
        f"{scratch_dir}/relays"
    )
    days_by_hop: dict[int, set[int]] = {}

    def read_arrivals(*hops: int) -> DataFrame:
        reader = spark.read.schema("account string, step int, day long, hops int")
        return reader.parquet(*(f"{scratch_dir}/hop-{hop}" for hop in hops))

    frontier = transfers.filter("fraudulent").select(*_ARRIVAL_COLUMNS).distinct()
    for hop in count(1):
        frontier.withColumn("hops", lit(hop)).write.parquet(f"{scratch_dir}/hop-{hop}")
        days_by_hop[hop] = {
            day for (day,) in read_arrivals(hop).select("day").distinct().collect()
        }
        reachable_days = {day + offset for day in days_by_hop[hop] for offset in (0, 1)}
        if not reachable_days:
            break
        day_filter = col("day").isin(*reachable_days)
        onward = _find_onward_transfers(
            read_arrivals(hop), candidate_edges.filter(day_filter), hot_keys
        )
        visited = read_arrivals(
            *(
                prev_hop
                for prev_hop, hop_days in days_by_hop.items()
                if hop_days & reachable_days
            )
        )
        frontier = (
            onward.select(*_ARRIVAL_COLUMNS)
            .distinct()
            .join(visited.filter(day_filter), _ARRIVAL_COLUMNS, "anti")
        )
    arrivals_by_account = read_arrivals(*days_by_hop).groupBy("account")
    return arrivals_by_account.agg(
        F.min("step").alias("first_step"), F.min("hops").alias("min_hops")
    )


def propagate_fraud_risk(wallet_txns: DataFrame) -> DataFrame:
    """Score each account's risk using a random walk with restart, seeded from fraud recipients."""
    edges = (
        wallet_txns.filter("name_orig <> name_dest")
        .groupBy(col("name_orig").alias("sender"), col("name_dest").alias("recipient"))
        .agg(bool_or(col("is_fraud").eqNullSafe(1)).alias("seeds_recipient"))
    )
    risk_scores = random_walk_with_restart(edges, RISK_ITERATIONS, RISK_DAMPING)
    return risk_scores.toDF("account", "is_seed", "risk")


@job
def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transfers that the recipient cashes out almost in full within a day."""
    return match_transfers_to_cashouts(read_input(spark, data_dir, "wallet_txns"))


@job
def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from fraudulent transfers forward in time, across any number of hops."""
    return trace_fraud_flows(read_input(spark, data_dir, "wallet_txns"))


@job
def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their proximity to known fraud in the payment network."""
    return propagate_fraud_risk(read_input(spark, data_dir, "wallet_txns"))


def _find_onward_transfers(
    arrivals: DataFrame, transfers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return transfers sent within the forwarding window of an arrival in the sender's account.

    Only the day's first arrival and the previous day's last arrival matter. Pre-aggregating to
    one row per account and day avoids join fan-out, however many arrivals the sender has.
    """
    is_same_day = col("day") == _day("step")
    forwarding_windows = (
        arrivals.withColumn("day", _explode_day_and_next("step"))
        .groupBy(col("account").alias("name_orig"), "day")
        .agg(
            F.min(when(is_same_day, col("step"))).alias("funded_from"),
            F.max(
                when(~is_same_day, col("step").cast("long") + FORWARDING_WINDOW_STEPS)
            ).alias("funded_to"),
        )
    )
    return (
        hot_keys.join(transfers, forwarding_windows, spread_by=["account"])
        .filter("step >= funded_from OR step <= funded_to")
        .select("name_orig", "day", "account", "step")
    )


def _day(step_column: str) -> Column:
    return floor_div(col(step_column).cast("long"), FORWARDING_WINDOW_STEPS)


def _explode_day_and_next(step_column: str) -> Column:
    return explode(array(_day(step_column), _day(step_column) + 1))


def _amount_bucket(cents: Column) -> Column:
    """Return a log-scale bucket as wide as the cash-out tolerance, so matches span two buckets."""
    return floor(log1p(cents) / math.log(100 / CASHOUT_MIN_PERCENT))
