"""Plain Python reference implementation of missing-value imputation for spending profiles."""

from math import isfinite

import numpy as np
import pandas as pd

from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import PROFILES
from tests.support.compare import run_reference_sql


def run_profile_completion(spark, case):
    """Impute each profile's missing features; return long-format rows and rejected profile IDs."""
    baseline = run_reference_sql("category_median_baseline", case.folder).to_pandas()
    medians = dict(zip(baseline.category + "_per_capita", baseline.median_per_capita))
    profile_rows = open_sources(spark, case.folder).read(PROFILES).collect()
    cells, rejected_ids = [], []
    for profile_id, inputs in {
        row.profile_id: row.inputs or [] for row in profile_rows
    }.items():
        entries = [
            (f"{entry.category}_per_capita", entry.per_capita)
            for entry in inputs
            if entry
        ]
        finite_entries = [
            (name, x) for name, x in entries if x is not None and isfinite(x)
        ]
        if any(x < 0 for _, x in finite_entries):
            rejected_ids.append((profile_id,))
            continue
        for feature in case.kept:
            if amounts := [x for name, x in finite_entries if name == feature]:
                cells.append((profile_id, feature, np.mean(amounts), "given"))
            elif feature in dict(entries):
                cells.append((profile_id, feature, medians[feature], "default"))
            else:
                cells.append((profile_id, feature, 0.0, "absent"))
    columns = ["profile_id", "feature", "per_capita", "origin"]
    return pd.DataFrame(cells, columns=columns), sorted(rejected_ids)
