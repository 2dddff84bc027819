"""Data quality checks for the three feeds: profiling, duplicate keys and row reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, xxhash64

from riskloom.functions.numbers import nan_as_null, total
from riskloom.functions.risk import is_fraud, is_labelled, is_legit, outlier_flag
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.plans.lakehouse.silver import fill_nulls, harmonise, read_feeds, survivors
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import create_small_df
from riskloom.sources.feeds import ANON, CARD, WALLET

# Compare values in a separate column per type, since a double cannot represent every bigint.
_SLOT_BY_TYPE = {"string": "text", "int": "whole", "bigint": "whole", "double": "real"}
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double"}

_PROFILE_AGGREGATES = {
    "n_rows": "sum(count)",
    "n_null": "sum(if(text IS NULL AND whole IS NULL AND real IS NULL, count, 0))",
    "n_nan": "sum(if(isnan(real), count, 0))",
    "n_empty": "sum(if(text = '', count, 0))",
    "n_distinct": "count(text) + count(number)",
    "min_value": "min(number)",
    "max_value": "max(number)",
    "max_length": "max(length(text))",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column in one scan: missing values, exact distinct count, range and max length.

    Values are pre-aggregated before the shuffle, so constant columns add very little cost.
    """
    columns = [
        (table_name, column)
        for table_name, df in tables.items()
        for column in df.columns
    ]
    spark = next(iter(tables.values())).sparkSession
    column_lookup = create_small_df(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, feed string, column_name string",
    )

    def unpivot(table_name: str, df: DataFrame) -> DataFrame:
        stack_args = []
        for column, dtype in df.dtypes:
            stack_args.append(str(columns.index((table_name, column))))
            stack_args += [
                f"{slot_type}({f'`{column}`' if slot == _SLOT_BY_TYPE[dtype] else 'NULL'})"
                for slot, slot_type in _SLOT_TYPES.items()
            ]
        stacked = df.selectExpr(f"stack({len(df.columns)}, {', '.join(stack_args)})")
        return stacked.toDF("column_no", *_SLOT_TYPES)

    stacked = union_all(unpivot(table_name, df) for table_name, df in tables.items())
    profiles = (
        stacked.groupBy(*stacked.columns)
        .count()
        .withColumn(
            "number", coalesce(col("whole").cast("double"), nan_as_null(col("real")))
        )
        .groupBy("column_no")
        .agg(
            *(
                expr(agg_expr).alias(name)
                for name, agg_expr in _PROFILE_AGGREGATES.items()
            )
        )
    )
    count_columns = [name for name in _PROFILE_AGGREGATES if name.startswith("n_")]
    return (
        column_lookup.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def find_duplicate_keys(payments: DataFrame) -> DataFrame:
    """Find duplicate payment keys and summarise how their rows differ.

    Nearly all keys are unique, so key hashes are counted first to select the few rows that need
    a full comparison. False positives from hash collisions are removed by the exact count.
    """
    hashed = payments.withColumn("_key", xxhash64(*PAYMENT_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    return (
        hashed.join(duplicate_hashes, "_key", "left_semi")
        .groupBy(*payments.columns)
        .count()
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_variants"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            ((count_if(is_fraud()) > 0) & (count_if(is_legit()) > 0)).alias(
                "label_conflict"
            ),
        )
        .filter("n_rows > 1")
    )


def reconcile_row_counts(harmonised: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts per source, from the raw feed to the model input."""
    amount = col("amount")
    feed_metrics = harmonised.groupBy("source_tag").agg(
        count("*").alias("feed_rows"),
        count_if(nan_as_null(amount).isNull()).alias("amounts_filled"),
        count_if(col("transaction_type").isNull()).alias("types_filled"),
        total(nan_as_null(amount)).alias("feed_amount"),
    )
    # Anonymised rows are never dropped as duplicates, so they can be counted without assigning IDs.
    filled = fill_nulls(harmonised)
    is_anonymised = col("source_tag") == ANON.source_tag
    silver = survivors(filled.filter(~is_anonymised)).unionByName(
        filled.filter(is_anonymised)
    )
    silver_metrics = silver.groupBy("source_tag").agg(
        count("*").alias("silver_rows"),
        total(amount).alias("silver_amount"),
        F.sum(outlier_flag()).alias("outliers"),
        (count("*") - count_if(is_labelled())).alias("unlabelled"),
        count_if(is_labelled() & col("ts").isNull()).alias("untimed"),
        count_if(is_labelled() & col("ts").isNotNull()).alias("usable"),
    )
    duplicates_dropped = (col("feed_rows") - col("silver_rows")).alias(
        "duplicates_dropped"
    )
    reconciled = feed_metrics.join(silver_metrics, "source_tag", "left").fillna(0)
    return reconciled.select(
        *feed_metrics.columns, duplicates_dropped, *silver_metrics.columns[1:]
    )


@job
def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds."""
    feeds = read_feeds(spark, data_dir)
    return profile_columns({feed.table: df for feed, df in feeds.items()})


@job
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether deduplication would drop exact duplicates or conflicting payments."""
    return find_duplicate_keys(
        fill_nulls(harmonise(read_feeds(spark, data_dir, CARD, WALLET)))
    )


@job
def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the feeds through to scoring to detect silent data loss."""
    return reconcile_row_counts(harmonise(read_feeds(spark, data_dir)))
