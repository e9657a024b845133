"""Detect candidate person names in a text and score the evidence for each."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

from spend_outcomes.llm.privacy import names

GIVEN_NAME, FAMILY_NAME, FULL_NAME = NAME_KINDS = (
    "given_name",
    "family_name",
    "full_name",
)

# Evidence from a single text that a word is a name. The lower two levels are resolved corpus-wide.
POSSIBLE, LIKELY, CERTAIN = range(3)

GivenNames = Mapping[tuple[str, str], Sequence[str]]

_TITLE = f"(?:{'|'.join(names.TITLES)})"
_WORD = r"(?:Ma?c)?\p{Lu}\p{Ll}++"
_NAME = rf"(?!(?:{_TITLE}|{'|'.join(names.NAME_STOPWORDS)})\b)(?:[OD]')?{_WORD}(?:-{_WORD})*+\b"
_NAME_SEQUENCE = regex.compile(
    rf"(?<![\w-])(?:(?:(?P<title>{_TITLE})\.? ){{1,4}}(?:\p{{Lu}}\. )*+)?(?P<name>{_NAME})"
    rf"(?:(?P<initial> \p{{Lu}}\.)*+(?: (?:{'|'.join(names.PARTICLES)}))* (?P<name>{_NAME}))*"
)
_INTRODUCTION_CONTEXT = regex.compile(
    rf"(?<=\b(?i:{'|'.join(names.INTRODUCTION_PHRASES)}) )"
)
_PERSON_LEFT_CONTEXT = regex.compile(
    rf"(?<=\b(?i:{'|'.join(names.PERSON_LEFT_CONTEXT)}):? )"
)
_PERSON_RIGHT_CONTEXT = regex.compile(
    rf" (?:{'|'.join(names.PERSON_RIGHT_CONTEXT)})\b|, (?:who\b|[1-9][0-9]?,)"
)
_PLACE_OR_ORG_SUFFIX = regex.compile(rf" (?:{'|'.join(names.PLACE_AND_ORG_WORDS)})\b")
_CONJUNCTION = regex.compile(f",? (?:{'|'.join(names.CONJUNCTIONS)}) |, ")
_CAPITALIZED = regex.compile(r"(?<!\w)\p{Lu}\w++")

_HAN_NAME = rf"[{names.HAN_FAMILY_NAMES}]\p{{Han}}"
_HAN_NAME_SEQUENCE = regex.compile(
    rf"(?P<name>{_HAN_NAME}{{1,2}}?)(?P<title>{'|'.join(names.HAN_TITLES)})"
    rf"|(?<={'|'.join(names.HAN_INTRODUCTION_PHRASES)})(?P<name>{_HAN_NAME}{{1,2}})"
    rf"|(?<!\p{{Han}})(?P<name>{_HAN_NAME}{{2}})(?!\p{{Han}})"
)

# A cheap, linear-time prefilter that matches every text containing a name.
NAME_PREFILTER_PATTERN = (
    rf"{_TITLE}\.? \p{{Lu}}|\p{{L}}( \p{{Lu}}\.)* \p{{Lu}}[\p{{Ll}}']|\p{{Han}}"
)


class Span(NamedTuple):
    """A mention's offsets. Names also carry their title's gender and sequence start (``run``)."""

    start: int
    stop: int
    kind: str
    evidence: int = CERTAIN
    gender: str | None = None
    run: int | None = None


def find_name_spans(text: str, known_names: frozenset[str]) -> Iterator[Span]:
    """Yield spans of candidate name words, propagating ``CERTAIN`` evidence throughout the text."""
    candidates = list(_find_candidate_spans(text, known_names))
    words = [text[span.start : span.stop].lower() for span in candidates]
    certain_kinds = {
        word: span.kind
        for word, span in zip(words, candidates)
        if span.evidence == CERTAIN
    }
    for word, span in zip(words, candidates):
        yield span._replace(evidence=CERTAIN) if word in certain_kinds else span
    for word in _CAPITALIZED.finditer(text if certain_kinds else ""):
        if kind := certain_kinds.get(word[0].lower()):
            yield Span(*word.span(), kind, run=word.start())
    for match in _HAN_NAME_SEQUENCE.finditer(text):
        gender = names.HAN_TITLES.get(match["title"])
        yield Span(*match.span("name"), FULL_NAME, CERTAIN, gender, match.start())


def infer_gender(
    name: str, given_names: GivenNames, title_gender: str | None = None
) -> str | None:
    """Infer a lowercase name's gender from the name lists, then its titles, then its suffix."""
    by_lookup = (
        gender for (gender, _), members in given_names.items() if name in members
    )
    by_suffix = (
        gender
        for gender, suffixes in names.GIVEN_NAME_SUFFIXES.items()
        if name.endswith(suffixes)
    )
    return next(by_lookup, title_gender) or next(by_suffix, None)


def _find_candidate_spans(text: str, known_names: frozenset[str]) -> Iterator[Span]:
    previous_name_end = None
    for match in _NAME_SEQUENCE.finditer(text):
        scores = _score_name_parts(match, known_names)
        if previous_name_end and _CONJUNCTION.fullmatch(
            text, previous_name_end, match.start()
        ):
            scores = [max(score, LIKELY) for score in scores]
        previous_name_end = (
            match.end() if max(scores, default=POSSIBLE) >= LIKELY else None
        )
        gender = next(
            filter(None, map(names.TITLES.get, match.captures("title"))), None
        )
        for part_span, kind, score in zip(
            match.spans("name"), _classify_name_parts(match, known_names), scores
        ):
            for word in _CAPITALIZED.finditer(text, *part_span):
                yield Span(*word.span(), kind, score, gender, match.start())


def _score_name_parts(match: regex.Match, known_names: frozenset[str]) -> list[int]:
    """Return each part's evidence level, rejecting single words with no title or introduction."""
    text = match.string
    parts = [part.lower() for part in match.captures("name")]
    if match["title"] or _INTRODUCTION_CONTEXT.match(text, match.start()):
        return [CERTAIN] * len(parts)
    is_place_or_org = parts[0] in names.PLACE_PREFIXES or _PLACE_OR_ORG_SUFFIX.match(
        text, match.end()
    )
    if is_place_or_org or len(set(parts)) < 2:
        return []
    first_known_idx = next(
        (index for index, part in enumerate(parts[:-1]) if part in known_names), None
    )
    if first_known_idx is not None:
        return [POSSIBLE] * first_known_idx + [CERTAIN] * (len(parts) - first_known_idx)
    has_family_name = parts[-1] in names.FAMILY_NAMES or parts[-1].endswith(
        names.FAMILY_NAME_SUFFIXES
    )
    has_context = _PERSON_LEFT_CONTEXT.match(
        text, match.start()
    ) or _PERSON_RIGHT_CONTEXT.match(text, match.end())
    return [
        LIKELY if has_family_name or has_context or match["initial"] else POSSIBLE
    ] * len(parts)


def _classify_name_parts(match: regex.Match, known_names: frozenset[str]) -> list[str]:
    """Classify name parts by position.

    A single part is a family name if it follows a title, and a given name otherwise.
    """
    first, *others = (part.lower() for part in match.captures("name"))
    if not others:
        return [FAMILY_NAME if match["title"] else GIVEN_NAME]
    middle_kinds = (
        GIVEN_NAME if part in known_names else FAMILY_NAME for part in others[:-1]
    )
    return [GIVEN_NAME, *middle_kinds, FAMILY_NAME]
