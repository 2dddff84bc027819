"""Configuration for the pipeline stages from Silver to alerts."""

from dataclasses import dataclass, field, fields

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.risk import ALERT_THRESHOLD, OUTLIER_AMOUNT
from riskloom.models.fitting import FOREST_DEPTH, FOREST_TREES
from riskloom.operators.sampling import FRAUD_COPIES, SAMPLE_FRACTION, TEST_FRACTION
from riskloom.operators.velocity import VELOCITY_HORIZON


def _setting(default: float, stage: str, help_text: str):
    return field(default=default, metadata={"stage": stage, "help": help_text})


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. Changing a setting invalidates its stage, the first one that uses it."""

    outlier_amount: float = _setting(
        OUTLIER_AMOUNT, "silver", "larger amounts are outliers"
    )
    velocity_seconds: int = _setting(
        VELOCITY_HORIZON, "gold", "how far velocity looks back"
    )
    fraud_copies: float = _setting(
        FRAUD_COPIES, "gold", "the mean number of copies of a fraud"
    )
    seed: int = _setting(
        DEFAULT_SEED, "gold", "the seed of the copies, the sample and the forest"
    )
    sample_share: float = _setting(
        SAMPLE_FRACTION, "model", "the share of Gold that is sampled"
    )
    test_share: float = _setting(
        TEST_FRACTION, "model", "the share of the sample that is held out"
    )
    trees: int = _setting(FOREST_TREES, "model", "the number of trees")
    depth: int = _setting(FOREST_DEPTH, "model", "the greatest depth of a tree")
    alert_threshold: float = _setting(
        ALERT_THRESHOLD, "scores", "an alert's least probability"
    )

    def __post_init__(self) -> None:
        for name in (
            "velocity_seconds",
            "fraud_copies",
            "sample_share",
            "trees",
            "depth",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above 0.")
        for name in ("sample_share", "test_share", "alert_threshold"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1.")

    def of_stage(self, stage: str) -> dict[str, float]:
        """Return the settings that belong to the given stage."""
        stage_fields = [
            setting for setting in fields(self) if setting.metadata["stage"] == stage
        ]
        return {
            setting.name: setting.type(getattr(self, setting.name))
            for setting in stage_fields
        }


DEFAULTS = Settings()
