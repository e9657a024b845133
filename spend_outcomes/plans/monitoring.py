"""Monitor feature drift between submitted spending profiles and the model's reference municipalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.learning.profiles import SCORED, complete_profiles, screen_profiles
from spend_outcomes.operators.drift import distribution_drift
from spend_outcomes.plans.features import (
    get_all_municipality_features,
    ingest_and_process,
    load_training_scaler,
)
from spend_outcomes.plans.ingestion import Snapshots
from spend_outcomes.plans.scoring import category_medians
from spend_outcomes.plans.study import Study
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import PROFILES
from spend_outcomes.storage.scratch import scratch_scope
from spend_outcomes.storage.tables import write_table
from spend_outcomes.storage.workspace import Workspace

PROFILE_DRIFT_PATH = "reports/profile_drift"

_COLUMN_RENAMES = {
    "label": "feature",
    "known_count": "municipality_count",
    "new_count": "profile_count",
}


def report_drift(workspace: Workspace, profiles: DataFrame) -> DataFrame:
    """Write the drift between profiles and municipalities for each feature of the saved scaler.

    Rejected profiles are excluded. The rest count once each, imputed with the same defaults and
    zeros as in scoring. ``outside_count`` is the number of profiles outside the municipalities'
    range, where the forest cannot extrapolate. ``distance`` is the Kolmogorov-Smirnov statistic,
    the largest gap between the two cumulative distributions.
    """
    study = Study(Snapshots.load(workspace))
    features = load_training_scaler(workspace).features
    with scratch_scope(workspace.spark):
        valid_profiles = screen_profiles(profiles).where(F.col("status") == SCORED)
        imputed_profiles = complete_profiles(
            valid_profiles, features, category_medians(study, features)
        )
        drift = distribution_drift(
            get_all_municipality_features(study, features), imputed_profiles
        )
        return write_table(
            drift.withColumnsRenamed(_COLUMN_RENAMES),
            workspace.path(PROFILE_DRIFT_PATH),
        )


def publish_profile_drift(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run ingestion and processing, then write and return the drift report for submitted profiles."""
    workspace = Workspace.at(spark, out_dir)
    ingest_and_process(workspace, source)
    return report_drift(workspace, open_sources(spark, source).read(PROFILES))
