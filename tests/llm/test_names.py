"""Tests for pseudonymizing person names across a corpus. All names and numbers are synthetic."""

import re
from random import Random

import pytest

from spend_outcomes.llm.privacy import surrogates
from spend_outcomes.llm.privacy.formats import surrogate
from spend_outcomes.llm.privacy.names import FEMALE, GIVEN_NAMES, MALE
from spend_outcomes.llm.privacy.people import (
    FAMILY_NAME,
    FULL_NAME,
    GIVEN_NAME,
    infer_gender,
)
from spend_outcomes.llm.privacy.surrogates import (
    assign_surrogates,
    replace_personal_data,
)
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm.corpus import make_corpus, collect_sorted

KEY = b"a key made up for the test"
NAME_KINDS = [GIVEN_NAME, FAMILY_NAME]

# Maps each input text to the entity kinds expected to be replaced in it.
NAME_CASES = {
    "Kevin Johnson met Nancy Miller": NAME_KINDS * 2,
    "Brian Smith": NAME_KINDS,
    "Wei Zhang": NAME_KINDS,
    "王小明": [FULL_NAME],
    "昨天王小明去了北京": [FULL_NAME],
    "Anna Quarl met Katharina Vint": NAME_KINDS * 2,
    "Quarl was arrested": [FAMILY_NAME],
    "A photo shows Ysolde Quarl, and YSOLDE smiles.": [*NAME_KINDS, GIVEN_NAME],
    "Dr. Zebulon Quarl Vint Drumm": [GIVEN_NAME, *[FAMILY_NAME] * 3],
    "My name is Nancy Miller": NAME_KINDS,
    "Mrs. James": [FAMILY_NAME],
    "Mrs. Dagmuth van Orle": NAME_KINDS,
    "Mr. Baker left, and Baker wept.": [FAMILY_NAME] * 2,
    "Write to Quarl.Vint@example.com or quarl@example.com": ["email"] * 2,
    "Ring 020 7946 0958, 030 12345678 or 01 99 00 12 34.": ["phone"] * 3,
    "Baker is a trade: a baker bakes, as every baker knows.": [],
    "Quick Lesson is a quick lesson. Green Zorbel Bank said so on 01-02-2024 12:30.": [],
    "Nothing happens in Vorn Tal. New York says no.": [],
}
SENTENCE_TEMPLATES = [
    "{} said nothing.",
    "We thanked {} for it.",
    "{}, 42, was there.",
    "According to {}, it rained.",
    "Dear {},",
    "It was Prof. {} again.",
    "Both Peter Quarl and {} came.",
    "Then {} wrote back.",
    "Her colleague {} agreed.",
    "It belongs to {} now.",
]


def generate_unlisted_names(count):
    rng = Random(7)
    syllables = "bar dul fen gim hok jur kel mav nup rix sod tav".split()
    words = sorted(
        {"".join(rng.choices(syllables, k=3)).title() for _ in range(9 * count)}
    )
    rng.shuffle(words)
    return [f"{words.pop()} {words.pop()}" for _ in range(count)]


@pytest.fixture(scope="module")
def searched(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture(scope="module")
def results(spark, searched):
    full_names = generate_unlisted_names(100)
    texts = [
        *NAME_CASES,
        *(SENTENCE_TEMPLATES[n % 10].format(name) for n, name in enumerate(full_names)),
    ]
    texts += [f"Nobody saw {name.split()[1]}." for name in full_names]
    find_mentions = surrogates.find_mentions

    def find_mentions_spy(batch, given_names):
        searched.add(len(batch))
        return find_mentions(batch, given_names)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(surrogates, "find_mentions", find_mentions_spy)
        return dict(
            zip(
                texts,
                collect_sorted(replace_personal_data(make_corpus(spark, texts), KEY)),
            )
        )


def get_replacement_values(row):
    return [
        row.text[start : start + length].lower() for start, length, _ in row.replaced
    ]


@pytest.mark.parametrize("text", NAME_CASES)
def test_replaces_expected_entity_kinds(results, text):
    assert [kind for *_, kind in results[text].replaced] == NAME_CASES[text]
    assert not set(get_replacement_values(results[text])) & set(
        re.findall(r"\w+", " ".join(NAME_CASES).lower())
    )


def test_surrogates_are_consistent_across_documents_and_preserve_gender(results):
    replacements = {text: get_replacement_values(results[text]) for text in NAME_CASES}
    kevin, _, nancy, miller = replacements["Kevin Johnson met Nancy Miller"]
    anna, quarl, katharina, _ = replacements["Anna Quarl met Katharina Vint"]
    assert replacements["My name is Nancy Miller"] == [nancy, miller]
    assert replacements["Quarl was arrested"] == [quarl]
    assert replacements["王小明"] == replacements[
        "昨天王小明去了北京"
    ] and re.fullmatch("[一-龥]{3}", *replacements["王小明"])
    female_names = nancy, anna, katharina, replacements["Mrs. Dagmuth van Orle"][0]
    assert [infer_gender(name, GIVEN_NAMES) for name in (kevin, *female_names)] == [
        MALE,
        *[FEMALE] * 4,
    ]


def test_unlisted_names_are_detected_only_with_context_cues(results):
    output_words = set(
        re.findall(r"\w+", " ".join(row.text for row in results.values()))
    )
    missed_indices = [
        n
        for n, name in enumerate(generate_unlisted_names(100))
        if output_words & set(name.split())
    ]
    assert missed_indices == list(range(9, 100, 10))


def test_each_document_is_scanned_once(results, searched):
    assert searched.value == len(results)


def test_surrogate_assignment_matches_sequential_reference(spark):
    entities = [
        (kind, name)
        for name in GIVEN_NAMES[FEMALE, "latin"][::2]
        for kind in NAME_KINDS
    ]
    entities += [("ssn", str(number)) for number in range(100, 160)]
    reserved = {(kind == "ssn", value) for kind, value in entities}
    expected = {}
    for attempt in range(surrogates.MAX_ATTEMPTS):
        for entity in sorted(set(entities) - expected.keys()):
            candidate = entity[0] == "ssn", surrogate(
                KEY, *entity, attempt, GIVEN_NAMES
            )
            if candidate not in reserved:
                reserved.add(candidate)
                expected[entity] = candidate[1]
    assignments_df = assign_surrogates(
        create_small_dataframe(spark, entities, "kind string, value string"), KEY
    )
    assert {
        (row.kind, row.value): row.surrogate for row in assignments_df.collect()
    } == expected
