"""Settings, read from the Spark configuration under ``spark.spendOutcomes.``."""

from pyspark.sql import SparkSession

from spend_outcomes.errors import ConfigurationError

CONFIG_PREFIX = "spark.spendOutcomes."
DEFAULT_ROWS_PER_GROUP = 50_000


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a setting's value, or None if it is unset."""
    return spark.conf.get(CONFIG_PREFIX + name, None)


def get_settings_section(spark: SparkSession, name: str) -> dict[str, str]:
    """Return all settings under the ``name`` prefix, with the prefix stripped from the keys."""
    prefix = f"{CONFIG_PREFIX}{name}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def get_positive_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return a setting that must be a positive integer."""
    raw_value = get_setting(spark, name) or str(default)
    if not raw_value.isdecimal() or int(raw_value) < 1:
        raise ConfigurationError(
            f"{CONFIG_PREFIX}{name} must be a positive whole number, not {raw_value}"
        )
    return int(raw_value)


def get_max_rows_per_group(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in one task; larger groups are split."""
    return get_positive_int_setting(spark, "rowsPerGroup", DEFAULT_ROWS_PER_GROUP)
