"""Mixing a corpus to target shares of tokens along several dimensions at once.

Documents are summed into cells, one per combination of levels such as (source, language, topic).
Each level has a factor, and a cell is sampled with the product of its factors, capped at one.
Iterative proportional fitting goes round the dimensions and scales each level's factor by what it
should get over what it gets, until all marginals agree. Only cells are shuffled, never documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.draws import DEFAULT_SEED, uniform
from riskloom.llm.arrays import TokenizedTexts
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.workers import SLICE_BYTES, configure_workers, slice_batches
from riskloom.operators.hot_keys import join_materialized
from riskloom.operators.joins import is_broadcastable, with_group_aggregates
from riskloom.scratch import release_materialized, materialize

TOKEN_SHARE = 0.5
MAX_ITERATIONS = 50
# Fitting stops when no level's factor changes by more than this share in a sweep.
TOLERANCE = 1e-6
TOPIC_BITS = 3

# The weight of a cell whose level is short of tokens would otherwise grow without end.
_MAX_WEIGHT = 1e6
_CONTENT_WORD_BYTES = 5


@dataclass(frozen=True)
class TemperatureSampling:
    """Shares in proportion to a power of the natural ones: 1 keeps them, 0 makes them equal."""

    power: float


# Stated weights need not add up to one. Levels that they leave out are not sampled.
Target = TemperatureSampling | Mapping[object, float]


def mix(
    docs: DataFrame,
    tokens: Column,
    marginals: Sequence[tuple[Column, Target]],
    token_share: float = TOKEN_SHARE,
    seed: int = DEFAULT_SEED,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Per row of ``docs``: the struct ``doc``, its ``tokens``, ``probability`` and ``selected``.

    The expected selection has ``token_share`` of all tokens, shared out along each marginal's
    column as its target says. No row is drawn twice, so a level with too few tokens falls short.
    The draw is a hash of the whole row: a retry repeats it, and repeated rows share it.

    Null is a level like any other. Null or negative tokens count as none; such rows take their
    cell's probability. Weights of absent levels go to the others. All columns stay inside ``doc``,
    so no name can clash. No documents give no rows.
    """
    if not 0 < token_share <= 1:
        raise ValueError(
            f"The share of tokens must lie in (0, 1], not be {token_share}."
        )
    levels = [f"level_{number}" for number in range(len(marginals))]
    rows = docs.select(
        struct("*").alias("doc"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
        *(
            column.alias(level)
            for (column, _), level in zip(marginals, levels, strict=True)
        ),
    )
    cells = materialize(
        rows.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens"))
    )
    for (_, target), level in zip(marginals, levels, strict=True):
        cells = _with_token_target(cells, level, levels, target, token_share)
    rake = _rake_in_memory if is_broadcastable(cells) else _rake_with_joins
    raked = rake(
        cells.withColumn("weight", lit(float(token_share))), levels, max_sweeps
    )
    chances = materialize(
        raked.select(*levels, least("weight", lit(1.0)).alias("probability"))
    )
    drawn = rows.withColumn("content", xxhash64(to_json("doc")))
    selected = uniform(["content"], seed, "mix") < col("probability")
    return join_materialized(drawn, chances, levels, ["content"], "left").select(
        "doc", "tokens", "probability", selected.alias("selected")
    )


def with_text_profile(docs: DataFrame, name: str = "profile") -> DataFrame:
    """Add a struct of ``words`` and ``topic``, for corpora that bring neither tokens nor topics.

    The topic is the side of a few fixed random hyperplanes on which the counts of the text's longer
    words lie, so texts with like vocabulary tend to share it. A null text has no words and topic 0.
    """
    configure_workers(docs.sparkSession)
    profile = arrow_udf(_compute_text_profiles, "struct<words: bigint, topic: bigint>")
    return docs.withColumn(name, profile(text_or_empty().cast("binary")))


def _with_token_target(
    cells: DataFrame,
    level: str,
    levels: Sequence[str],
    target: Target,
    token_share: float,
) -> DataFrame:
    """Add ``<level>_goal``: how many tokens each cell's level should get."""
    available = col("available")
    if isinstance(target, TemperatureSampling):
        wish = F.pow(available, target.power)
    else:
        has_value = col(level).eqNullSafe
        stated = [
            when(has_value(value), float(weight)) for value, weight in target.items()
        ]
        wish = coalesce(*stated, lit(0.0))
    wishes = (
        cells.groupBy(level)
        .agg(F.sum("tokens").alias("available"))
        .withColumn("wish", when(available > 0, wish).otherwise(0.0))
    )
    all_tokens, all_wishes = wishes.agg(F.sum("available"), F.sum("wish")).first()
    scale = token_share * all_tokens / all_wishes if all_wishes else 0.0
    goals = materialize(
        wishes.select(level, (col("wish") * scale).alias(f"{level}_goal"))
    )
    return materialize(join_materialized(cells, goals, [level], levels))


def _rake_in_memory(
    cells: DataFrame, levels: Sequence[str], max_sweeps: int
) -> DataFrame:
    """For cells that measure small: all sweeps at the cost of one job."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    margins = [
        (
            table[level]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy(),
            table[f"{level}_goal"].to_numpy(),
        )
        for level in levels
    ]
    for _ in range(max_sweeps):
        change = 0.0
        for codes, goals in margins:
            drawn = np.bincount(codes, tokens * np.minimum(weights, 1))[codes]
            factors = np.divide(goals, drawn, out=np.ones(len(goals)), where=drawn > 0)
            weights = np.minimum(weights * factors, _MAX_WEIGHT)
            change = np.abs(factors - 1).max(initial=change)
        if change <= TOLERANCE:
            break
    raked = table.select(levels).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(
        raked, cells.select(*levels, "weight").schema
    )


def _rake_with_joins(
    cells: DataFrame, levels: Sequence[str], max_sweeps: int
) -> DataFrame:
    """The same sweeps for any number of cells, as when every host is a source of its own."""
    drawn = F.sum(col("tokens") * least("weight", lit(1.0))).alias("drawn")
    cells = materialize(cells)
    for _ in range(max_sweeps):
        change = 0.0
        for level in levels:
            earlier = cells
            cells = materialize(
                with_group_aggregates(cells, [level], [drawn], levels)
                .withColumn(
                    "factor", coalesce(try_divide(f"{level}_goal", "drawn"), lit(1))
                )
                .withColumn("weight", least(expr("weight * factor"), lit(_MAX_WEIGHT)))
                .drop("drawn")
            )
            release_materialized(earlier)
            change = max(
                change, cells.selectExpr("max(abs(factor - 1))").first()[0] or 0.0
            )
        if change <= TOLERANCE:
            break
    return cells


def _compute_text_profiles(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64)]
    topics = [np.zeros(0, np.int64)]
    for some in slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES):
        words = TokenizedTexts(some["text"])
        telling = np.flatnonzero(words.ends - words.starts >= _CONTENT_WORD_BYTES)
        owners, hashes = words.owners[telling], words.hashes[telling]
        sides = [
            np.bincount(owners, (hashes >> bit & 1) - 0.5, len(some)) > 0
            for bit in range(TOPIC_BITS)
        ]
        counts.append(words.counts)
        topics.append((1 << np.arange(TOPIC_BITS)) @ sides)
    fields = [np.concatenate(counts), np.concatenate(topics)]
    return pa.StructArray.from_arrays(fields, ["words", "topic"])
