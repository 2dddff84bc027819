"""Helpers for small test corpora. All texts, addresses and corrupted data are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.session import create_small_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "id_hash",
        "TEXT_HASH",
        "found",
        "unwanted",
        "wanted",
        "row",
        "doc",
        "profile",
        "words",
    ),
    *(
        "fingerprint",
        "spans",
        "score",
        "rank",
        "tokens",
        "host",
        "digest",
        "page",
        "a.b c",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words that vary with the seed."""
    rng = random.Random(seed)
    syllables = (
        "ta",
        "ri",
        "mon",
        "el",
        "ös",
        "ké",
        "us",
        "an",
        "dor",
        "vi",
        "sche",
        "lu",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + "." * (i % 11 == 10)
        for i in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null, blank and very long texts, duplicate rows, and reused or null ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_text(903, 60_000)),
        (904, generate_text(904, 90)),
        (904, generate_text(904, 90)),
        (905, generate_text(905, 90)),
        (905, generate_text(906, 90)),
        (None, generate_text(907, 90)),
        (None, None),
    ]


def create_df_with_clashing_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with ``CLASHING_NAMES`` as extra columns."""
    extra_cols = {name: lit("extra") for name in CLASHING_NAMES}
    return create_small_df(spark, rows, schema).coalesce(3).withColumns(extra_cols)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row. Values must be hashable."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
