"""A test dataset paired with expected results from the reference implementations."""

from dataclasses import dataclass
from functools import cached_property

import pandas as pd

from spend_outcomes.plans.study import Study
from tests.support import brute_force
from tests.support.compare import run_reference_sql


@dataclass
class Case:
    """A source directory, its snapshot-backed study, and expected tables indexed by municipality."""

    folder: str
    study: Study

    @cached_property
    def raw(self) -> pd.DataFrame:
        """The unpruned features of the training municipalities."""
        return brute_force.pivot_cells(self._training_cells, "per_capita")

    @cached_property
    def target(self) -> pd.Series:
        """The overall score of each training municipality."""
        return self._training_cells.groupby("entity_id").score_overall.first()

    @cached_property
    def kept(self) -> pd.DataFrame:
        """The training features after VIF pruning."""
        return brute_force.prune_features(self.raw)

    @cached_property
    def scaled(self) -> pd.DataFrame:
        """The training features after VIF pruning and scaling."""
        return brute_force.scale_features(self.kept, self.kept).add_prefix("scaled_")

    @cached_property
    def everyone(self) -> pd.DataFrame:
        """The selected features for all municipalities, including those without a score."""
        cells = run_reference_sql("build_ranking_table", self.folder).to_pandas()
        feature_cells = cells.assign(feature=cells.category + "_per_capita")
        return brute_force.pivot_cells(feature_cells, "per_capita")[self.kept.columns]

    @cached_property
    def _training_cells(self) -> pd.DataFrame:
        return run_reference_sql("build_training_table", self.folder).to_pandas()
