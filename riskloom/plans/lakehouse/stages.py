"""End-to-end pipeline from CSV files to audited alerts.

Stages exchange data only through stored tables and the saved model. Every output records the input
state and settings it was built from. A stage is up to date when all its outputs match the current
state, so a restart resumes where the previous run stopped, and a new delivery or a changed setting
rebuilds everything downstream.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from riskloom.functions.risk import is_fraud, is_legit
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.plans.lakehouse.audit import get_overall_status, read_layers
from riskloom.plans.lakehouse.bronze import read_feed, restore_landing, write_bronze
from riskloom.plans.lakehouse.gold import write_gold
from riskloom.plans.lakehouse.scoring import write_scores
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.plans.lakehouse.silver import write_silver
from riskloom.plans.lakehouse.training import write_model
from riskloom.scratch import scratch_scope
from riskloom.sources.deliveries import LandingZone
from riskloom.sources.feeds import FEEDS
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.versions import BUILT_FROM, VersionProperties, Versioned

log = logging.getLogger(__name__)

STAGE_NAMES = ("bronze", "silver", "gold", "model", "scores")


@dataclass(frozen=True)
class _Stage:
    input_state: Callable[[], str]
    build: Callable[[Settings, VersionProperties], object]
    outputs: Sequence[Versioned]


def run_stages(
    lake: Lakehouse,
    landing: LandingZone | None = None,
    names: Sequence[str] = STAGE_NAMES,
    force: bool = False,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Run the named stages that are stale, or all of them if ``force``, and return those that ran.

    Only the ``bronze`` stage requires the landing zone.
    """
    if "bronze" in names and landing is None:
        raise ValueError("The bronze stage needs a landing folder.")
    stages = _build_stages(lake, landing)
    executed = []
    for name in sorted(names, key=STAGE_NAMES.index):
        stage = stages[name]
        state = f"{stage.input_state()} {settings.of_stage(name)}"
        if force or any(output.mark(BUILT_FROM) != state for output in stage.outputs):
            log.info("Running stage %s.", name)
            with scratch_scope():
                stage.build(settings, {BUILT_FROM: state})
            executed.append(name)
    return executed


def build_run_report(lake: Lakehouse) -> DataFrame:
    """Audit the layers and count each source's rows in every layer from Bronze to alerts."""
    read_results = read_layers(lake)
    layers_df = union_all(
        result.rows.select(
            lit(name.partition("_")[0]).alias("layer"),
            "source_tag",
            *(["fraud_label"] if name in ("silver", "gold") else []),
        )
        for name, result in read_results.items()
    )
    layer = col("layer")
    count_conditions = {
        "bronze_rows": layer == "bronze",
        "silver_rows": layer == "silver",
        "silver_frauds": (layer == "silver") & is_fraud(),
        "gold_legit_rows": (layer == "gold") & is_legit(),
        "gold_fraud_rows": (layer == "gold") & is_fraud(),
        "scored_rows": layer == "scores",
        "alert_rows": layer == "alerts",
    }
    return (
        layers_df.groupBy("source_tag")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("overall", lit(get_overall_status(read_results)))
    )


@job
def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archived CSV deliveries and return a per-source audit report."""
    lake = Lakehouse(spark, output_dir)
    run_stages(lake, restore_landing(lake, data_dir))
    return build_run_report(lake)


def _build_stages(lake: Lakehouse, landing: LandingZone | None) -> dict[str, _Stage]:
    def make_state_getter(*inputs: Versioned) -> Callable[[], str]:
        return lambda: " ".join(upstream.require_latest().token for upstream in inputs)

    def write_silver_from_bronze(settings: Settings, marks: VersionProperties) -> None:
        write_silver(
            lake, {feed: read_feed(lake, feed) for feed in FEEDS}, settings, marks
        )

    bronze_tables = list(lake.bronze.values())
    return {
        "bronze": _Stage(
            lambda: landing.state(),
            lambda _, marks: write_bronze(lake, landing, marks),
            [*bronze_tables, lake.quarantine, lake.deliveries],
        ),
        "silver": _Stage(
            make_state_getter(*bronze_tables), write_silver_from_bronze, [lake.silver]
        ),
        "gold": _Stage(
            make_state_getter(lake.silver), partial(write_gold, lake), [lake.gold]
        ),
        "model": _Stage(
            make_state_getter(lake.gold),
            partial(write_model, lake),
            [lake.model, lake.metrics],
        ),
        "scores": _Stage(
            make_state_getter(lake.gold, lake.model),
            partial(write_scores, lake),
            [lake.scores, lake.alerts],
        ),
    }
