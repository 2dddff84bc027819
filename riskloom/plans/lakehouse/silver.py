"""Silver layer: all feeds in one schema, deduplicated, with nulls filled and outliers flagged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, struct
from pyspark.sql.types import StructType

from riskloom.functions.clock import feed_hours_to_timestamp, feed_seconds_to_timestamp
from riskloom.functions.parsing import parse_timestamp
from riskloom.functions.risk import OUTLIER_AMOUNT, outlier_flag
from riskloom.jobs import job
from riskloom.operators.duplicates import deduplicate_by_max, number_duplicates
from riskloom.operators.joins import union_all
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.schemas import ANON_FEED, COORDINATES, PAYMENT_KEY, PAYMENTS
from riskloom.sources.feeds import ANON, CARD, FEEDS, WALLET, Feed
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.versions import VersionProperties

# Defaults for a null (or NaN) amount and a null type, and the anonymised feed's transaction type.
FILL_DEFAULTS = {"amount": 0.0, "transaction_type": "UNKNOWN"}
ANON_TYPE = "CREDIT_CARD"

# Keep the row that ranks highest on these columns per id and timestamp, so no fraud label is lost.
DEDUP_ORDER = ("fraud_label", "amount", "transaction_type", "source_tag", *COORDINATES)

FeedFrames = Mapping[Feed, DataFrame]


def read_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> FeedFrames:
    """Read the input tables for the given feeds, or for all feeds by default."""
    return {feed: read_input(spark, data_dir, feed.table) for feed in feeds or FEEDS}


def harmonise(
    feeds: FeedFrames, passthrough_cols: Mapping[Feed, Sequence[str]] | None = None
) -> DataFrame:
    """Map batch or streaming feeds to the common payment schema without dropping rows.

    Anonymised rows use a fingerprint of their values as id until :func:`assign_ids` makes it
    unique. ``passthrough_cols`` lists the columns to preserve in a struct named after each feed.
    """

    def map_columns(feed: Feed, df: DataFrame) -> DataFrame:
        struct_cols = (
            [struct(*passthrough_cols[feed]).alias(feed.name)]
            if passthrough_cols
            else []
        )
        df = df.select(
            *struct_cols,
            *_COLUMN_MAPPINGS[feed](),
            lit(feed.source_tag).alias("source_tag"),
        )
        return df.to(StructType([*PAYMENTS, *df.schema[: len(struct_cols)]]))

    return union_all(map_columns(feed, df) for feed, df in feeds.items())


def fill_nulls(payments: DataFrame) -> DataFrame:
    """Fill missing amounts and transaction types. Empty strings are left unchanged."""
    return payments.fillna(FILL_DEFAULTS)


def assign_ids(fingerprinted_df: DataFrame, load_id: str | None = None) -> DataFrame:
    """Build unique ids from fingerprints, adding ``occurrence`` to distinguish identical rows.

    Passing ``load_id`` prevents collisions between identical rows from different loads, while a
    replayed load gets the same ids as before.
    """
    unique_id = concat_ws("-", "transaction_id", lit(load_id), "occurrence")
    return number_duplicates(fingerprinted_df).withColumn("transaction_id", unique_id)


def survivors(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by id and timestamp, independently of input order."""
    return deduplicate_by_max(payments, PAYMENT_KEY, DEDUP_ORDER)


def clean(
    harmonised_df: DataFrame,
    load_id: str | None = None,
    outlier_amount: float = OUTLIER_AMOUNT,
    *,
    deduplicate: bool = True,
) -> DataFrame:
    """Transform harmonised rows into Silver rows. Each row is shuffled once.

    Callers that merge the result with stored rows can defer deduplication to the merge.
    """
    filled_df = fill_nulls(harmonised_df)
    is_anonymised = col("source_tag") == ANON.source_tag
    anon_df = assign_ids(filled_df.filter(is_anonymised), load_id).drop("occurrence")
    non_anon_df = filled_df.filter(~is_anonymised)
    payments = (survivors(non_anon_df) if deduplicate else non_anon_df).unionByName(
        anon_df
    )
    return payments.withColumn("is_outlier", outlier_flag(outlier_amount))


def read_and_clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows for the three feed tables without writing them."""
    return clean(harmonise(read_feeds(spark, data_dir)))


def write_silver(
    lake: Lakehouse,
    feeds: FeedFrames,
    settings: Settings = DEFAULTS,
    marks: VersionProperties | None = None,
) -> None:
    """Overwrite the Silver table."""
    lake.silver.replace(
        clean(harmonise(feeds), outlier_amount=settings.outlier_amount), marks
    )


@job
def clean_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the three feeds, write the Silver table, and return it."""
    lake = Lakehouse(spark, output_dir)
    write_silver(lake, read_feeds(spark, data_dir))
    return lake.silver.read()


@job
def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each anonymised payment a unique surrogate key that is stable across runs."""
    anon_df = read_input(spark, data_dir, ANON.table)
    return assign_ids(
        anon_df.select(_fingerprint(), "time_sec", "amount", "class_label")
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of an anonymised row as a hex string.

    Spark's hash skips nulls, so a null bitmask is hashed along with the values.
    """
    columns_sql = ", ".join(ANON_FEED.names)
    null_mask = " + ".join(
        f"if({c} IS NULL, {1 << n}L, 0L)" for n, c in enumerate(ANON_FEED.names)
    )
    hashes_sql = ", ".join(
        f"lpad(hex(xxhash64({salt}, {null_mask}, {columns_sql})), 16, '0')"
        for salt in (1, 2)
    )
    return expr(f"concat('anon-', {hashes_sql})").alias("transaction_id")


def _card_columns() -> list[Column]:
    return [
        col("trans_num").alias("transaction_id"),
        parse_timestamp(col("trans_date_trans_time")).alias("ts"),
        col("amt").alias("amount"),
        col("category").alias("transaction_type"),
        col("is_fraud").alias("fraud_label"),
        *map(col, COORDINATES),
    ]


def _anon_columns() -> list[Column]:
    return [
        _fingerprint(),
        feed_seconds_to_timestamp(col("time_sec")).alias("ts"),
        col("amount"),
        lit(ANON_TYPE).alias("transaction_type"),
        col("class_label").alias("fraud_label"),
    ]


def _wallet_columns() -> list[Column]:
    return [
        concat("step", "name_orig").alias("transaction_id"),
        feed_hours_to_timestamp(col("step")).alias("ts"),
        col("amount"),
        col("txn_type").alias("transaction_type"),
        col("is_fraud").alias("fraud_label"),
    ]


_COLUMN_MAPPINGS = {CARD: _card_columns, ANON: _anon_columns, WALLET: _wallet_columns}
