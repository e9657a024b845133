"""Output locations for jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from spend_outcomes.storage.scratch import scratch_path


@dataclass(frozen=True)
class Workspace:
    """A root output folder. Each job writes and overwrites only its own subfolders."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Workspace:
        """Return a workspace at ``out_dir`` or, if unset, in a temporary scratch folder."""
        return cls(spark, out_dir.rstrip("/") if out_dir else scratch_path(spark))

    def path(self, *segments: str) -> str:
        """Return an output path under the workspace root."""
        return "/".join([self.root, *segments])
