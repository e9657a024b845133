"""Exceptions with actionable messages for operators."""


class SpendOutcomesError(Exception):
    """Base class for errors explicitly raised by this package."""


class ConfigurationError(SpendOutcomesError):
    """A setting is missing, or too low for the data."""


class SourceError(SpendOutcomesError):
    """A source table is missing, lacks a required column or changed while it was read."""


class TrainingError(SpendOutcomesError):
    """A model could not be fitted as specified."""


class MissingOutputError(SpendOutcomesError):
    """An upstream job's output is missing, incomplete or unreadable."""

    def __init__(
        self, path: str, upstream_job: str, reason: str = "is missing or incomplete"
    ):
        super().__init__(f"{path} {reason}; the '{upstream_job}' job makes it")
