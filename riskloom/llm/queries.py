"""Queries that run each operator on a full table in a data directory and return a flat report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from riskloom.llm import settings
from riskloom.llm.contamination import measure_contamination
from riskloom.llm.corpus import DOC_KEY, read_table
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import mix, with_text_profile
from riskloom.llm.neighbours import nearest_neighbours
from riskloom.llm.quality import score_quality
from riskloom.llm.repeats import strip_repeated_bytes
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.tokens import count_tokens
from riskloom.llm.urls import classify_urls
from riskloom.llm.warc import assemble_captures, read_records, write_warc
from riskloom.scratch import materialize, create_scratch_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each sampled query among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(queries, embeddings)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is suitable for training, along with its evidence and priors."""
    labels = settings.quality_criteria(read_table(spark, data_dir, "labels"))
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, labels, *settings.document_site()).drop(*DOC_KEY)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > settings.TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as repeats of 400+ bytes, and a digest of the rest.

    ``n_passage_bytes`` and ``n_passages`` measure repeats that start at a word boundary and span
    400 bytes or more than 50 words, regardless of line wrapping. They therefore include repeats
    that are too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    removed_bytes = _total_span_length("spans")
    return strip_repeated_bytes(docs, passage_words=settings.MIN_REPEAT_WORDS).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("passages").alias("n_passage_bytes"),
        _array_size("passages").alias("n_passages"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled for training."""
    profiled = with_text_profile(read_table(spark, data_dir, "documents"))
    docs = materialize(profiled.select("doc_id", "source", "lang", "profile.*"))
    mixed = mix(docs, col("words"), settings.mixture_marginals(col("topic")))
    return mixed.select("doc.*", "probability", "selected")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, and its top notice containment score."""
    mentions = col("mentions")
    notices = col("notices")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        array_min(mentions.start).alias("first_word"),
        array_max(mentions.start).alias("last_word"),
        _join_sorted_distinct(mentions.label).alias("base_labels"),
        _join_sorted_distinct(concat(mentions.label, notices.label)).alias("labels"),
        coalesce(array_max(notices.score), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, with the matching rule and any flagged terms."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), settings.URL_RULES
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        _join_sorted_distinct(col("terms.strict")).alias("strict_terms"),
        _join_sorted_distinct(col("terms.soft")).alias("soft_terms"),
        "terms.soft_weight",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return assemble_captures(read_records(spark, archive_dir, payloads=False)).select(
        col("metadata")["page-id"].cast("long").alias("page_id"),
        col("payload.bytes").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        "response.record_type",
        col("original.metadata")["page-id"].cast("long").alias("refers_to"),
    )


def _array_size(array_col: str) -> Column:
    return size(array_col).cast("long")


def _total_span_length(spans: str) -> Column:
    return expr(
        f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"
    )


def _join_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
