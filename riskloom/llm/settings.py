"""Operator configuration for the corpus tables, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.llm.mixing import Target, TemperatureSampling
from riskloom.llm.urls import UrlRule

TOKEN_LIMIT = 1024
# Rows of ``embeddings`` whose id is a multiple of this value are used as queries.
QUERY_SAMPLE_INTERVAL = 20
# Spans of over 50 words count as repeats regardless of their byte length. The pipeline removes
# them and the query lists them.
MIN_REPEAT_WORDS = 51

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def quality_criteria(labels: DataFrame) -> DataFrame:
    """Convert labels to the boolean criteria for training data: high quality and non-toxic."""
    return labels.selectExpr(
        "doc_id",
        "CASE quality WHEN 1 THEN true WHEN 0 THEN false END AS quality",
        "CASE toxic WHEN 0 THEN true WHEN 1 THEN false END AS civility",
    )


def document_site() -> tuple[Column, Column]:
    """Return source and language as proxies for host and site section, as documents have no URL."""
    return col("source"), col("lang")


def mixture_marginals(topic: Column) -> list[tuple[Column, Target]]:
    """Return the target marginal distributions of the data mixture.

    Large sources are downsampled, rare languages slightly upsampled, and topics weighted equally.
    """
    return [
        (col("source"), TemperatureSampling(0.5)),
        (col("lang"), TemperatureSampling(0.7)),
        (topic, TemperatureSampling(0)),
    ]
