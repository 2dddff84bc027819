"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the full output of the previous stage and returns documents with the same columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from riskloom.llm import settings
from riskloom.llm.contamination import decontaminate
from riskloom.llm.corpus import read_table, unique_column_name
from riskloom.llm.mixing import mix, with_text_profile
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.scratch import release_materialized, materialize, scratch_scope
from riskloom.session import build_session
from riskloom.sources.storage import Location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    labels = settings.quality_criteria(read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, labels, *settings.document_site())


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or over 50 words, and recompute ``n_chars``.

    Documents made up entirely of repeats are dropped. Null and empty texts are left unchanged.
    """
    cleaned = remove_repeats(docs, words=settings.MIN_REPEAT_WORDS)
    return cleaned.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. Null is its own category."""
    profile_col = unique_column_name(docs.columns, "profile")
    marginals = settings.mixture_marginals(col(profile_col).topic)
    mixed = mix(with_text_profile(docs, profile_col), col(profile_col).words, marginals)
    return mixed.filter("selected").select("doc.*").drop(profile_col)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result and releasing the previous one."""
    docs = source_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        with scratch_scope() as keep:
            docs = keep(materialize(stage(spark, docs, sf_dir)))
        if previous_docs is not source_docs:
            release_materialized(previous_docs)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Write the training mix as Parquet. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output_dir", help="where the mix is written")
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    if Location(spark, options.output_dir).exists():
        parser.error(f"{options.output_dir} exists already.")
    run(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
