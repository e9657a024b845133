"""Read a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
from functools import cache
from typing import NamedTuple

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spend_outcomes.errors import ConfigurationError

# Byte-level pre-tokenization regex. L, N and S stand for letters, numbers and whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Tokenizer files map these bytes to the same code points, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PLANE_SIZE = 0x10000
_SURROGATES = range(0xD800, 0xE000)


class Vocabulary(NamedTuple):
    """Token ids keyed by bytes, merges in rank order, and added tokens, which are never split."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: dict[str, int]


def parse_vocabulary(content: bytes) -> Vocabulary:
    """Parse a tokenizer file, rejecting unsupported options that would change the encoding."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ConfigurationError("only plain byte-level BPE tokenizers are supported")

    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {
        0x100 + position: byte for position, byte in enumerate(non_printable_bytes)
    }

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    added_ids = {token["content"]: token["id"] for token in added_tokens}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in added_ids
        },
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        added_ids,
    )


def build_word_pattern(n_planes: int = 17) -> str:
    """Build the pre-tokenization regex for text within the first ``n_planes`` Unicode planes.

    Regex engines use different Unicode versions, so character classes are expanded to the ranges
    that the ``tokenizers`` library matches. Classes limited to the Basic Multilingual Plane (BMP)
    match several times faster.
    """
    return _WORD_PATTERN_TEMPLATE.format_map(
        {
            name: "".join(
                _char_class_ranges(pattern, plane) for plane in range(n_planes)
            )
            for name, pattern in _CHAR_CLASSES.items()
        }
    )


@cache
def _char_class_ranges(pattern: str, plane: int) -> str:
    plane_start = plane * _PLANE_SIZE
    code_points = range(plane_start, plane_start + _PLANE_SIZE)
    characters = "".join(
        "\0" if code in _SURROGATES else chr(code) for code in code_points
    )
    runs = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(
        characters
    )
    return "".join(rf"\U{ord(run[0]):08x}-\U{ord(run[-1]):08x}" for run, _ in runs)
