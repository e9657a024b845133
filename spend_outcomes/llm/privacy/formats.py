"""Keyed, format-preserving surrogates that keep an entity's kind, script, length and checksum."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from spend_outcomes.llm.privacy.names import (
    GENDERED_SUFFIXES,
    HAN_FAMILY_NAMES,
    HAN_GIVEN_NAMES,
    LAST_LETTERS,
    STREET_SUFFIXES,
    STREET_PARTICLES,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
)
from spend_outcomes.llm.privacy.people import (
    FAMILY_NAME,
    FULL_NAME,
    GIVEN_NAME,
    GivenNames,
    infer_gender,
)

# Characters are substituted within their own group, so that words stay pronounceable.
_CHARACTER_GROUPS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρτφχψ",
)

# Surrogates grow by one character every this many attempts, in case a format runs out of values.
_ATTEMPTS_PER_LENGTH = 6

# Number of attempts that sample from the given name lists before generating a synthetic name.
_LISTED_ATTEMPTS = 3

_STREET_WORDS = "|".join(
    [*TRAILING_STREET_TYPES, *LEADING_STREET_TYPES, *STREET_PARTICLES]
)
_STREET_PART = rf"(?P<kept>\b(?:{_STREET_WORDS})|{'|'.join(STREET_SUFFIXES)})\b|(?P<house>[0-9]+)|."


class _KeyedRandom:
    """An HMAC-seeded pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *context: object):
        seed = hmac.digest(key, repr(context).encode(), "sha256")
        blocks = (
            hashlib.sha512(seed + counter.to_bytes(8)).digest() for counter in count()
        )
        self._words = (
            int.from_bytes(block[offset : offset + 4])
            for block in blocks
            for offset in range(0, 64, 4)
        )

    def one_of(self, choices: Sequence):
        return choices[next(self._words) % len(choices)]

    def like(self, text: str, groups: Sequence[str] = _CHARACTER_GROUPS) -> str:
        """Replace every letter and digit with one of the same script, group and case."""
        return "".join(
            self.one_of(_get_substitute_chars(character, groups)) for character in text
        )


def surrogate(
    key: bytes,
    kind: str,
    value: str,
    attempt: int,
    given_names: GivenNames,
    title_gender: str | None = None,
) -> str:
    """Return the candidate surrogate for ``attempt``, in the same canonical form as ``value``.

    ``title_gender`` is the gender implied by the titles used with a name.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind == GIVEN_NAME:
        gender = infer_gender(value, given_names, title_gender)
        script = _get_script_and_category(value[0])[0].lower()
        known_names = (
            given_names.get((gender, script), ()) if attempt < _LISTED_ATTEMPTS else ()
        )
        if candidates := [
            name for name in known_names if len(name) == len(value) and name != value
        ]:
            return rng.one_of(candidates)
        last_letter = LAST_LETTERS.get(gender, {}).get(script) or rng.like(value[-1])
        return rng.like(value[:-1] + value[-1] * extra_length) + last_letter
    if kind == FULL_NAME:
        family_name = _KeyedRandom(key, kind, value[0]).one_of(
            HAN_FAMILY_NAMES.replace(value[0], "")
        )
        all_characters = "".join(HAN_GIVEN_NAMES.values())
        characters = HAN_GIVEN_NAMES.get(
            infer_gender(value, given_names, title_gender), all_characters
        )
        return family_name + "".join(
            rng.one_of(characters) for _ in range(len(value) - 1 + extra_length)
        )
    if kind == FAMILY_NAME:
        gendered_suffix = next(
            (suffix for suffix in GENDERED_SUFFIXES if value[1:].endswith(suffix)), ""
        )
        stem = value.removesuffix(gendered_suffix)
        return rng.like(stem + stem[-1] * extra_length) + gendered_suffix
    if kind == "email":
        local_part, domain = value.split("@")
        domain_name, tld = domain.rsplit(".", 1)
        return f"{rng.like(local_part + '0' * extra_length)}@{_KeyedRandom(key, domain).like(domain_name)}.{tld}"
    if kind == "street":
        return _generate_street_address(rng, value, extra_length)
    if kind == "ipv4":
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octet_ranges = (
            range(256) if extra_length else ranges_by_width[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.one_of(choices)) for choices in octet_ranges)
    if kind == "card":
        payload = value[0] + rng.like(value[1:-1] + "0" * extra_length)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        country = value[:2]
        account = rng.like(value[4:] + "0" * extra_length)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind == "phone":
        first_digit = value[0] if value[0] in "01" else rng.one_of("23456789")
        return first_digit + rng.like(value[1:] + "0" * extra_length)
    is_hex = re.fullmatch("[0-9a-f:-]+|[0-9A-F:-]+", value)
    return rng.like(
        value + "0" * extra_length,
        (string.digits, "abcdef") if is_hex else _CHARACTER_GROUPS,
    )


def format_surrogate(kind: str, mention: str, replacement: str) -> str:
    """Format a surrogate to match the separators or case of the original mention."""
    if kind in ("card", "iban", "phone", "ssn"):
        characters = iter(replacement)
        formatted = "".join(
            next(characters) if old.isalnum() else old for old in mention
        )
        return formatted + "".join(characters)
    if kind == "secret":
        return replacement
    if kind == "street":
        uppercase_flags = (old.isupper() for old in mention if old.isalpha())
        return "".join(
            new.upper() if new.isalpha() and next(uppercase_flags, False) else new
            for new in replacement
        )
    if mention.isupper():
        return replacement.upper()
    pairs = zip(mention.ljust(len(replacement)), replacement)
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum of a card number modulo 10, which is 0 for a valid number."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _generate_street_address(rng: _KeyedRandom, address: str, extra_digits: int) -> str:
    """Replace the house number and street name, preserving the street type."""

    def replace_match(match: re.Match) -> str:
        if match["house"]:
            return rng.one_of("123456789") + rng.like(match[0][1:] + "0" * extra_digits)
        return match["kept"] or rng.like(match[0])

    return re.sub(_STREET_PART, replace_match, address)


def _get_substitute_chars(character: str, groups: Sequence[str]) -> Sequence[str]:
    """Return a character's substitutes from its group, falling back to nearby code points."""
    if not character.isalnum():
        return character
    base_character = unicodedata.normalize("NFD", character.casefold())[0]
    for group in groups:
        if base_character in group:
            return group.upper() if character.isupper() else group
    block_start = ord(character) & ~0xFF
    neighbours = map(chr, range(block_start, block_start + 0x100))
    return [
        other
        for other in neighbours
        if _get_script_and_category(other) == _get_script_and_category(character)
    ]


def _get_script_and_category(character: str) -> tuple[str, str]:
    return unicodedata.name(character, "").partition(" ")[0], unicodedata.category(
        character
    )
