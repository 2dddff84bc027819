"""Reproducible oversampling and splitting of payments, without a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    count,
    count_if,
    explode,
    floor,
    lit,
    when,
)

from riskloom.functions.draws import DEFAULT_SEED, choice, poisson, uniform
from riskloom.functions.risk import is_fraud
from riskloom.schemas import PAYMENT_KEY

FRAUD_COPIES = 5
SAMPLE_FRACTION = 0.15
TEST_FRACTION = 0.2
TRAIN, TEST, UNUSED = "train", "test", "unused"


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. A count of 0 drops the row."""
    placeholders = array_repeat(lit(True), num_copies.cast("int"))
    return df.withColumn("_copy", explode(placeholders)).drop("_copy")


def poisson_copies(mean: float = FRAUD_COPIES, seed: int = DEFAULT_SEED) -> Column:
    """Return a Poisson-distributed copy count for fraudulent payments, and 1 otherwise."""
    return when(is_fraud(), poisson(_oversampling_draw(seed), mean)).otherwise(1)


def has_zero_copies(mean: float = FRAUD_COPIES, seed: int = DEFAULT_SEED) -> Column:
    """Return a compact filter predicate for rows where :func:`poisson_copies` is 0."""
    return is_fraud() & (_oversampling_draw(seed) < math.exp(-mean))


def fixed_copies(num_copies: int = FRAUD_COPIES) -> Column:
    """Return a fixed copy count for fraudulent payments, and 1 otherwise."""
    return when(is_fraud(), num_copies).otherwise(1)


def subset(
    keys: Sequence[str],
    sample_share: float = SAMPLE_FRACTION,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign sampled rows to ``TRAIN`` or ``TEST``, and all other rows to ``UNUSED``.

    Rows with the same ``keys`` are always assigned to the same split.
    """
    probabilities = {TRAIN: sample_share * (1 - test_share), UNUSED: 1 - sample_share}
    return choice(uniform(keys, seed, "subset"), probabilities, TEST)


def fold(keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a 0-based cross-validation fold. Rows with the same ``keys`` always share a fold."""
    return floor(uniform(keys, seed, "fold") * num_folds).cast("int")


def count_classes(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the (legitimate, fraudulent) counts of labelled payments."""
    row_count, fraud_count = labelled_df.agg(count("*"), count_if(is_fraud())).first()
    return row_count - fraud_count, fraud_count


def class_weight(legit_count: int, fraud_count: int) -> Column:
    """Return the row weight that balances the two classes, or 1 if only one class is present."""
    if not legit_count or not fraud_count:
        return lit(1.0)
    weight_per_class = (legit_count + fraud_count) / 2
    return when(is_fraud(), weight_per_class / fraud_count).otherwise(
        weight_per_class / legit_count
    )


def balancing_copies(
    legit_count: int, fraud_count: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return copy counts that oversample the minority class to parity, in expectation."""
    if not legit_count or not fraud_count:
        return lit(1)
    minority_count, majority_count = sorted((legit_count, fraud_count))
    base_copies, remainder = divmod(majority_count, minority_count)
    has_extra_copy = uniform(PAYMENT_KEY, seed, "parity") < remainder / minority_count
    is_minority = is_fraud() if fraud_count < legit_count else ~is_fraud()
    return when(is_minority, has_extra_copy.cast("long") + base_copies).otherwise(1)


def _oversampling_draw(seed: int) -> Column:
    return uniform(PAYMENT_KEY, seed, "copies")
