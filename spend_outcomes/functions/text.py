"""String helpers for labels and column names."""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any character without the Unicode White_Space property, identically in Python and Java.
_NON_WHITESPACE_PATTERN = (
    r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)


def has_text(column: str) -> Column:
    """Check whether a column contains a non-whitespace character; false for null."""
    return F.col(column).isNotNull() & F.col(column).rlike(_NON_WHITESPACE_PATTERN)


def label_has_text(label: str) -> bool:
    """Check whether a label contains a non-whitespace character, consistent with ``has_text``."""
    return re.search(_NON_WHITESPACE_PATTERN, label) is not None


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_names(
    labels: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Convert labels to unique column names, adding a numeric suffix on collision.

    Names are compared case-insensitively to match Spark's column resolution.
    """
    used_names = {name.lower() for name in reserved_names}
    names = []
    for label in labels:
        candidates = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names
