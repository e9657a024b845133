"""Readers for the source tables, backed by a database or a Parquet extract of it."""

from pyspark.sql import SparkSession

from spend_outcomes import settings
from spend_outcomes.errors import ConfigurationError
from spend_outcomes.sources.base import Sources
from spend_outcomes.sources.database import DatabaseSources
from spend_outcomes.sources.files import FileSources


def open_sources(spark: SparkSession, location: str | None = None) -> Sources:
    """Open a JDBC URL or a folder of Parquet tables, defaulting to the ``source`` setting."""
    location = location or settings.get_setting(spark, "source")
    if not location:
        raise ConfigurationError(
            f"name the sources, or set {settings.CONFIG_PREFIX}source"
        )
    if location.startswith("jdbc:"):
        return DatabaseSources(spark, location)
    return FileSources(spark, location)
