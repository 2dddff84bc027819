"""Check that each model scored every payment exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, explode, expr

from riskloom.jobs import job
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input


def compute_score_coverage(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Count scored and missed payments, and duplicate and orphaned scores, per version and source.

    Scores are counted under their own source tag, and matched payments under the payment's tag.
    """
    score_counts = scores.groupBy("model_version", "source_tag", *PAYMENT_KEY).count()
    payment_keys = payments.select(*PAYMENT_KEY, col("source_tag").alias("booked_tag"))
    match_counts = (
        null_safe_join(score_counts, payment_keys, PAYMENT_KEY, "left")
        .groupBy("model_version", "source_tag", "booked_tag")
        .agg(F.sum("count").alias("rows"), count("*").alias("different"))
        .selectExpr(
            "model_version",
            """stack(2,
                source_tag, rows, rows - different, if(booked_tag IS NULL, different, 0L), 0L,
                booked_tag, 0L, 0L, 0L, different
            ) AS (source_tag, score_rows, repeats, strays, scored)""",
        )
        .filter("source_tag IS NOT NULL")
    )

    # Each model version is expected to cover every source, including those it never scored.
    source_tags = union_all(
        [
            payments.selectExpr("source_tag", "ts IS NOT NULL AS timed"),
            scores.select("source_tag"),
        ]
    )
    versions = (
        scores.select("model_version").distinct().agg(collect_list("model_version"))
    )
    expected_counts = (
        source_tags.groupBy("source_tag")
        .agg(count_if("timed").alias("timed"), count_if(~col("timed")).alias("untimed"))
        .withColumn("versions", versions.scalar())
        .select(
            "source_tag", "timed", "untimed", explode("versions").alias("model_version")
        )
    )
    count_columns = ("timed", "untimed", "scored", "score_rows", "repeats", "strays")
    return (
        union_all([expected_counts, match_counts])
        .groupBy("model_version", "source_tag")
        .agg(*(expr(f"coalesce(sum({name}), 0)").alias(name) for name in count_columns))
        .selectExpr(
            "model_version",
            "source_tag",
            "scored",
            "untimed",
            "timed - scored AS missed",
            "score_rows",
            "repeats",
            "strays",
            "timed = scored AND repeats = 0 AND strays = 0 AS complete",
        )
    )


@job
def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the score log against the history, counting missed payments and orphaned scores."""
    history = read_input(spark, data_dir, "txn_history")
    return compute_score_coverage(history, read_input(spark, data_dir, "score_log"))
