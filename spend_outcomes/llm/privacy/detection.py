"""Detect personal data (PII) and credentials in texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from spend_outcomes.llm.privacy import people
from spend_outcomes.llm.privacy.names import (
    STREET_SUFFIXES,
    STREET_PARTICLES,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
)
from spend_outcomes.llm.privacy.people import GivenNames, Span

MENTIONS_TYPE = (
    "array<struct<start: long, length: long, kind: string, value: string, evidence: long, "
    "gender: string, run: long>>"
)
_MENTION_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(("start", "length"), pa.int64()),
        **dict.fromkeys(("kind", "value"), pa.string()),
        "evidence": pa.int64(),
        "gender": pa.string(),
        "run": pa.int64(),
    }
)


class Detector(NamedTuple):
    """A regex detector. The mention is the ``entity`` group if present, otherwise the whole match.

    ``hint`` is a much cheaper linear-time prefilter: every match of ``pattern`` contains a match
    of ``hint``.
    """

    kind: str
    hint: str
    pattern: str


_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[opsu]_|xox[bp]-|sk_live_|sk-)"
_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key|access_?key)["']? ?(?:=|: ?["'])"""
)
_NAME = r"(?:[OD]'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"

_PLACE_NAME = rf"{_NAME}(?: {_NAME}){{0,2}}"
# After these words a number is a year or a count, as in "the 1929 Wall Street crash".
_HOUSE_NUMBER = r"(?<!\b(?i:in|the|of|since|by) )\b[1-9][0-9]{0,4}[A-Za-z]?\b"
_STREET_AFTER = f"(?:{'|'.join(TRAILING_STREET_TYPES).title()})"
_STREET_BEFORE = (
    f"(?i:{'|'.join(LEADING_STREET_TYPES)})(?: (?:{'|'.join(STREET_PARTICLES)}))*"
)
_STREET_ENDING = f"(?:{'|'.join(STREET_SUFFIXES)})"

# In priority order: when two mentions overlap, the earlier detector takes precedence.
DETECTORS = (
    Detector(
        "secret", _ASSIGNMENT, rf"""{_ASSIGNMENT} ?["']?(?P<entity>[^\s"',;]{{5,}}\w)"""
    ),
    Detector(
        "secret", _KEY_PREFIX, rf"\b{_KEY_PREFIX}(?P<entity>[A-Za-z0-9_-]{{16,}})"
    ),
    Detector(
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----(?P<entity>[A-Za-z0-9+/=\s]++)-----END",
    ),
    Detector(
        "secret", "eyJ", r"(?<![\w-])eyJ(?P<entity>[\w-]{8,}+(?:\.[\w-]{8,}+){2})"
    ),
    Detector("secret", "Bearer ", r"\bBearer (?P<entity>[\w.~+/-]{19,}\w)"),
    Detector("secret", "://[^ :/@]+:", r"://[^\s:/@]++:(?P<entity>[^\s/@]++)@"),
    Detector("email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"),
    Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![0-9+]|[0-9]\.)(?:[2-6][0-9]{13,18}|[0-9]{16}|[0-9]{4}([ -])"
        r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![0-9])",
    ),
    Detector(
        "ssn", "[0-9]{2}-[0-9]{4}", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
    ),
    Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<![0-9]\.?){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    ),
    Detector(
        "ipv6",
        "[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        rf"(?<![\w:])(?=[0-9A-Fa-f]{{4}}:)(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}"
        rf"|(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}})(?![\w:])",
    ),
    Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    Detector(
        "phone",
        r"\+[1-9]",
        r"(?<![0-9])\+(?:[17]|[2-9][0-9](?:[0-9](?=[ .-]))?)[ .-]?"
        r"(?P<entity>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?![0-9])",
    ),
    # National format: trunk prefix 0, an area code, at least ten digits and a consistent separator.
    Detector(
        "phone",
        r"\b0[1-9][0-9]{0,3}[ )./-]",
        r"(?<![\w.,:/-]|[0-9] )(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ ./-])[0-9]{2,8}"
        r"(?:([ .-])[0-9]{2,6}(?:\1[0-9]{2,4}){0,2})?(?![0-9:])(?<=(?:[0-9][ )./-]{0,2}){10})",
    ),
    Detector(
        "street",
        rf" {_STREET_AFTER}\b",
        rf"{_HOUSE_NUMBER} {_PLACE_NAME} {_STREET_AFTER}\b",
    ),
    Detector(
        "street",
        rf"\b{_STREET_BEFORE} \p{{Lu}}",
        rf"{_HOUSE_NUMBER},? {_STREET_BEFORE} {_PLACE_NAME}|\b{_STREET_BEFORE} {_PLACE_NAME},? {_HOUSE_NUMBER}",
    ),
    Detector(
        "street",
        f"{_STREET_ENDING} [1-9]",
        rf"\b\p{{Lu}}\p{{Ll}}+{_STREET_ENDING} {_HOUSE_NUMBER}",
    ),
)


def find_mentions(texts: pa.Array, given_names: GivenNames) -> pa.Array:
    """Return each text's non-overlapping mentions in order, with offsets in code points.

    Mentions of one entity have the same ``kind`` and ``value``, regardless of case and separators.
    Names are returned word by word, including candidates that need corpus-level confirmation.
    """
    known_names = frozenset(name for names in given_names.values() for name in names)
    # A single combined prefilter lets most texts skip the per-detector scans.
    combined_prefilter = "|".join(
        [people.NAME_PREFILTER_PATTERN, *(detector.hint for detector in DETECTORS)]
    )
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, combined_prefilter))
    candidate_texts = texts.take(candidate_rows)

    def filter_candidates(prefilter: str) -> Iterator[tuple[int, str]]:
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(candidate_texts, prefilter)
        )
        return zip(
            candidate_rows[matched_indices],
            candidate_texts.take(matched_indices).to_pylist(),
        )

    spans_by_row = [[] for _ in range(len(texts))]
    for detector in DETECTORS:
        pattern = regex.compile(detector.pattern)
        group = pattern.groupindex.get("entity", 0)
        for row, text in filter_candidates(detector.hint):
            spans_by_row[row] += [
                Span(*match.span(group), detector.kind)
                for match in pattern.finditer(text)
            ]
    for row, text in filter_candidates(people.NAME_PREFILTER_PATTERN):
        spans_by_row[row] += people.find_name_spans(text, known_names)
    mentions = [
        spans and _resolve_overlaps(text.as_py(), spans)
        for text, spans in zip(texts, spans_by_row)
    ]
    return pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))


def canonicalize(kind: str, mention: str) -> str:
    """Normalize a mention so that all variants of an entity have the same value."""
    if kind in ("card", "iban", "phone", "ssn"):
        return "".join(filter(str.isalnum, mention))
    return mention if kind == "secret" else mention.lower()


def _resolve_overlaps(text: str, spans: list[Span]) -> list[tuple]:
    is_covered = np.zeros(len(text), bool)
    mentions = []
    for start, stop, kind, *metadata in spans:
        if not is_covered[start:stop].any() and any(map(str.isalnum, text[start:stop])):
            is_covered[start:stop] = True
            mentions.append(
                (
                    start,
                    stop - start,
                    kind,
                    canonicalize(kind, text[start:stop]),
                    *metadata,
                )
            )
    return sorted(mentions)
