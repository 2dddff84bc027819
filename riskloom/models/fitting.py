"""Train and score ML pipelines that combine feature encoding with a classifier."""

import math
from collections.abc import Hashable, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, expr, xxhash64

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.risk import DECISION_THRESHOLD, is_labelled
from riskloom.models.pruning import prune_forest
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import cached
from riskloom.session import concurrently

# Features in feature vector order. The one-hot encoded transaction type comes last.
NUMERIC_FEATURES = (
    "amount",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "tx_velocity",
    "is_outlier",
    "card_merchant_dist",
)
MODEL_FEATURES = (*NUMERIC_FEATURES, "transaction_type")

FOREST_TREES = 30
FOREST_DEPTH = 8
# The encoder holds every transaction type in memory, and each adds a feature dimension.
MAX_TYPES = 10_000

WEIGHT_COL = "weight"
_ROWS_PER_PARTITION = (10_000, 500_000)
_TARGET_PARALLELISM = 8
# Fill value for missing optional features. A single tree split separates it from all real values.
_MISSING_SENTINEL = -1e30
# Declaring both classes in the label metadata keeps a forest binary even on single-class data.
# Logistic regression must not use it: trained only on legitimate rows, it would always predict fraud.
_FOREST_LABEL_COL = "declared_label"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Pipeline stages that follow feature encoding. They read ``features`` and end with a classifier.
Learner = Sequence[Estimator | Transformer]


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable training rows."""


class TooManyCategoriesError(ValueError):
    """Raised when transaction type cardinality is too high to encode, e.g. if a feed sends free text."""


def forest(
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
    weighted: bool = False,
) -> Learner:
    """Build a random forest learner. If ``weighted``, the training data must include ``WEIGHT_COL``."""
    classifier = RandomForestClassifier(
        labelCol=_FOREST_LABEL_COL, numTrees=trees, maxDepth=depth, seed=seed
    )
    return [classifier.setWeightCol(WEIGHT_COL) if weighted else classifier]


def boosted_trees(trees: int = 10, depth: int = 4, seed: int = DEFAULT_SEED) -> Learner:
    """Build a gradient-boosted tree learner. Defaults are small because each tree level scans the data."""
    return [GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)]


def logistic(reg_param: float = 1e-3) -> Learner:
    """Build a logistic regression learner with log-scaled skewed features and cyclical hour encoding."""
    derived_features = {
        "_log_amount": "sign(amount) * log1p(abs(amount))",
        "_log_velocity": "log1p(tx_velocity)",
        "_log_distance": "log1p(card_merchant_dist)",
        "_hour_sine": "sin(hour_of_day * pi() / 12)",
        "_hour_cosine": "cos(hour_of_day * pi() / 12)",
    }
    input_cols = [
        *derived_features,
        "day_of_week",
        "is_weekend",
        "is_outlier",
        "_type_vector",
    ]
    return [
        _build_sql_transformer(derived_features),
        VectorAssembler(inputCols=input_cols, outputCol="_linear_features"),
        LogisticRegression(
            featuresCol="_linear_features", regParam=reg_param, maxIter=30
        ),
    ]


def has_complete_features() -> Column:
    """Check that no numeric feature is null or NaN. Failing rows are excluded from training and scoring."""
    return expr(
        " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in NUMERIC_FEATURES)
    )


def usable(features_df: DataFrame) -> DataFrame:
    """Return labelled rows with complete features, for training or evaluation."""
    return features_df.filter(is_labelled() & has_complete_features())


def fit(
    train_df: DataFrame,
    learner: Learner | None = None,
    optional_inputs: Sequence[str] = (),
) -> PipelineModel:
    """Fit the transaction type encoder and a classifier (random forest by default) on the same data.

    ``optional_inputs`` names additional nullable numeric features for tree-based learners.
    """
    return fit_models(train_df, [learner or forest()], optional_inputs)[0]


def fit_models(
    train_df: DataFrame,
    learners: Sequence[Learner],
    optional_inputs: Sequence[str] = (),
    at_once: int | None = None,
) -> list[PipelineModel]:
    """Fit multiple learners, sharing the cached training data and feature encoding.

    Forests that differ only in depth are trained once. ``at_once`` is the number of concurrent
    fits and defaults to :func:`get_fit_parallelism`.

    MLlib sampling depends on partitioning and row order, so the data is repartitioned and sorted
    deterministically to ensure the same rows always produce the same model.
    """
    weight_cols = [WEIGHT_COL] if WEIGHT_COL in train_df.columns else []
    label = col("fraud_label").cast("double").alias("label")
    df = usable(train_df).select(
        xxhash64(*PAYMENT_KEY).alias("_order"),
        label,
        *MODEL_FEATURES,
        *optional_inputs,
        *weight_cols,
    )
    row_count, num_types = df.agg(
        count("*"), approx_count_distinct("transaction_type")
    ).first()
    if not row_count:
        raise EmptyTrainingSetError(
            "No labelled row with complete inputs is available for training."
        )
    if num_types > MAX_TYPES:
        raise TooManyCategoriesError(
            f"About {num_types} transaction types were found; {MAX_TYPES} fit a model."
        )
    partitioned_df = df.repartition(_choose_partition_count(row_count), "_order")
    with cached(
        partitioned_df.sortWithinPartitions(*df.columns).drop("_order")
    ) as sorted_df:
        encoder = Pipeline(stages=_build_feature_stages(optional_inputs)).fit(sorted_df)
        forest_label = col("label").alias(
            _FOREST_LABEL_COL, metadata=_BINARY_LABEL_METADATA
        )
        encoded_df = encoder.transform(sorted_df).select("*", forest_label)
        spark = train_df.sparkSession
        fit_tasks = [
            partial(_fit_learner_group, group, encoded_df)
            for group in _group_learners(learners)
        ]
        group_results = concurrently(
            spark, fit_tasks, at_once or get_fit_parallelism(spark, row_count)
        )
    fitted_stages = {
        index: stages for result in group_results for index, stages in result.items()
    }
    return [
        PipelineModel([*encoder.stages, *fitted_stages[index]])
        for index in sorted(fitted_stages)
    ]


def get_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Return the number of concurrent fits needed to give each core two full partitions.

    Each fit holds a few hundred bytes per row on the executors. Additional fits would have no idle
    cores to use and would only cause data to spill to disk.
    """
    target_rows = 2 * spark.sparkContext.defaultParallelism * max(_ROWS_PER_PARTITION)
    return math.ceil(target_rows / max(row_count, 1))


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` and ``prediction``, dropping rows with incomplete features."""
    scored_df = model.transform(features_df.filter(has_complete_features()))
    probability = vector_to_array("probability")[1].alias("fraud_probability")
    is_predicted_fraud = col("fraud_probability") > DECISION_THRESHOLD
    return scored_df.select(*features_df.columns, probability).withColumn(
        "prediction", is_predicted_fraud.cast("double")
    )


def get_feature_name(index: int) -> str:
    """Return the feature name for an index in the feature vector."""
    return MODEL_FEATURES[min(index, len(NUMERIC_FEATURES))]


def _group_learners(learners: Sequence[Learner]) -> list[dict[int, Learner]]:
    """Group learners, keyed by index. Only forests that are identical apart from depth share a group."""
    groups: dict[Hashable, dict[int, Learner]] = {}
    for index, learner in enumerate(learners):
        group_key: Hashable = index
        if len(learner) == 1 and isinstance(learner[0], RandomForestClassifier):
            params = learner[0].extractParamMap().items()
            group_key = frozenset(
                (param.name, value)
                for param, value in params
                if param.name != "maxDepth"
            )
        groups.setdefault(group_key, {})[index] = learner
    return list(groups.values())


def _fit_learner_group(
    family: Mapping[int, Learner], encoded: DataFrame
) -> dict[int, list[Transformer]]:
    """Return each learner's fitted stages. For multiple forests, fit the deepest and prune it."""
    if len(family) == 1:
        ((index, learner),) = family.items()
        return {index: Pipeline(stages=list(learner)).fit(encoded).stages}
    depths = {index: learner[0].getMaxDepth() for index, learner in family.items()}
    deepest_index = max(depths, key=depths.get)
    full_model = family[deepest_index][0].fit(encoded)
    return {
        index: [
            (
                full_model
                if index == deepest_index
                else prune_forest(encoded.sparkSession, full_model, depth)
            )
        ]
        for index, depth in depths.items()
    }


def _build_feature_stages(
    optional_inputs: Sequence[str],
) -> list[Estimator | Transformer]:
    """Build the stages that produce ``features``. Unseen transaction types are encoded as all zeros."""
    imputed = {
        f"_filled_{name}": f"coalesce(nanvl(double({name}), NULL), {_MISSING_SENTINEL})"
        for name in optional_inputs
    }
    return [
        # MLlib rejects empty strings as category names, so prefix every transaction type.
        _build_sql_transformer(
            {"_type": "concat('type=', transaction_type)"} | imputed
        ),
        StringIndexer(inputCol="_type", outputCol="_type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="_type_index", outputCol="_type_vector"),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "_type_vector", *imputed],
            outputCol="features",
        ),
    ]


def _build_sql_transformer(columns: dict[str, str]) -> Transformer:
    projections = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def _choose_partition_count(row_count: int) -> int:
    """Choose a partition count that uses several cores on small data and bounds memory on large data."""
    min_rows, max_rows = _ROWS_PER_PARTITION
    min_partitions = min(math.ceil(row_count / min_rows), _TARGET_PARALLELISM)
    return max(min_partitions, math.ceil(row_count / max_rows))
