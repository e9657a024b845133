"""Tests for replacing PII with surrogates. All names, numbers and credentials are synthetic."""

import re
from ipaddress import ip_address

import pyarrow as pa
import pytest

from spend_outcomes.llm import queries
from spend_outcomes.llm.privacy.detection import find_mentions
from spend_outcomes.llm.privacy.formats import iban_remainder, luhn_remainder, surrogate
from spend_outcomes.llm.privacy.names import FEMALE, GIVEN_NAMES, MALE
from spend_outcomes.llm.privacy.surrogates import (
    assign_surrogates,
    replace_personal_data,
)
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm.corpus import make_corpus, collect_sorted, generate_prose

KEY = b"a key made up for the test"

# Each case is (prefix, entity, entity kind, regex the surrogate must match).
ENTITIES = [
    (
        "Mail ",
        "Jo.Doe7@mail.example.org",
        "email",
        r"[A-Z][a-z]\.[A-Z]\w\w\d@\w{4}\.\w{7}\.org",
    ),
    ("Пишите ", "иван@пример.рф", "email", r"[а-я]{4}@[а-я]{6}\.рф"),
    ("📞 +1 ", "(202) 555-0143", "phone", r"\([2-9]\d\d\) \d{3}-\d{4}"),
    ("+49 ", "30 5550 1234", "phone", r"\d\d \d{4} \d{4}"),
    ("Card ", "4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("Account ", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("Number ", "987-65-4321", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("Host ", "192.0.2.17", "ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    ("Host ", "2001:db8::8a2e", "ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]"),
    ("password=", "0a1b2c3d4e5f", "secret", r"(\d[a-f]){6}"),
    ("Key AKIA", "MADEUP0000MADEUP", "secret", r"[A-Z]{6}\d{4}[A-Z]{6}"),
    ("Bearer ", "made-up-token-0000000", "secret", r"[a-z]{4}-[a-z]{2}-[a-z]{5}-\d{7}"),
    ("Bearer eyJ", "madeup00.madeup11.madeup22", "secret", r"([a-z]{6}\d\d\.?){3}"),
    (
        "At ",
        "41b North Quarl Street",
        "street",
        r"[1-9]\d[a-z]( [A-Z][a-z]{4}){2} Street",
    ),
    ("Au ", "7, rue de la Vinte", "street", r"[1-9], rue de la [A-Z][a-z]{4}"),
    ("En ", "Calle del Zurbo 15", "street", r"Calle del [A-Z][a-z]{4} [1-9]\d"),
    ("In der ", "Drummstraße 120", "street", r"[A-Z][a-z]{4}straße [1-9]\d\d"),
]


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        row.text
        for row in collect_sorted(replace_personal_data(make_corpus(spark, texts), key))
    ]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [f"{prefix}{entity}. End" for prefix, entity, *_ in ENTITIES]
    return dict(
        zip(
            ENTITIES,
            collect_sorted(replace_personal_data(make_corpus(spark, texts), KEY)),
        )
    )


@pytest.mark.parametrize("case", ENTITIES, ids=lambda case: case[2])
def test_surrogate_preserves_kind_and_format_with_valid_check_digits(replaced, case):
    prefix, entity, kind, pattern = case
    assert list(map(tuple, replaced[case].replaced)) == [
        (len(prefix), len(entity), kind)
    ]
    replacement = replaced[case].text.removeprefix(prefix).removesuffix(". End")
    assert replacement != entity and re.fullmatch(pattern, replacement)
    validators = {
        "card": lambda: luhn_remainder(replacement.replace(" ", "")) == 0,
        "iban": lambda: iban_remainder(replacement.replace(" ", "")) == 1,
        "ipv4": lambda: ip_address(replacement),
        "ipv6": lambda: ip_address(replacement),
    }
    assert kind not in validators or validators[kind]()


def test_name_surrogates_are_consistent_and_preserve_gender_and_script(spark):
    texts = [
        "Anna Quarl met Peter Quarl. QUARL left, and Anna too.",
        "Mrs. Quarl",
        "Ольга Зюзина",
    ]
    words, titled_words, cyrillic_words = (
        re.findall(r"\w+", text) for text in pseudonymize_texts(spark, texts)
    )
    female_name, family_name, _, male_name, *_ = words
    assert words == [
        female_name,
        family_name,
        "met",
        male_name,
        family_name,
        family_name.upper(),
        "left",
        "and",
        female_name,
        "too",
    ]
    assert titled_words == ["Mrs", family_name] and not {
        female_name,
        male_name,
        family_name,
    } & {"Anna", "Peter", "Quarl"}
    assert female_name.lower() in GIVEN_NAMES[FEMALE, "latin"]
    assert male_name.lower() in GIVEN_NAMES[MALE, "latin"]
    assert cyrillic_words[0].lower() in GIVEN_NAMES[FEMALE, "cyrillic"]
    assert re.fullmatch("[А-Я][а-я]{2}ина", cyrillic_words[1])


def test_replaces_all_name_parts_including_around_initials(spark):
    (text,) = pseudonymize_texts(
        spark, ["Prof. Dr. Zebulon Quarl-Vint wrote to John F. O'Drumm today"]
    )
    assert re.fullmatch(
        r"Prof\. Dr\. \w{7} \w{5}-\w{4} wrote to \w+ F\. \w'\w{5} today", text
    )
    assert not re.search("Zebulon|Quarl|Vint|John|Drumm", text)


@pytest.mark.parametrize(
    ("text", "values"),
    [
        (
            "My name is Zebulon Quarl, but call me Zebulon.",
            ["zebulon", "quarl", "zebulon"],
        ),
        ("Mein Name ist Dr. Vint. Меня зовут Зюзя.", ["vint", "зюзя"]),
        ("postgres://app:madeup@localhost/db and http://host:80/@page", ["madeup"]),
        (
            "-----BEGIN PRIVATE KEY-----\nmade\nup==\n-----END PRIVATE KEY-----",
            ["\nmade\nup==\n"],
        ),
        ("Dr. Quarl" + " A." * 100_000, ["quarl"]),
        ("Mr. West and Jane North saw San Diego Zoo.", ["west", "jane", "north"]),
    ],
    ids=[
        "introduction",
        "other languages",
        "URL",
        "private key",
        "endless initials",
        "places",
    ],
)
def test_detects_entities_from_context_cues(text, values):
    (mentions,) = find_mentions(pa.array([text]), GIVEN_NAMES).to_pylist()
    assert [mention["value"] for mention in mentions] == values


def test_entity_format_variants_share_a_key_dependent_surrogate(spark):
    texts = [
        "+1 (202) 555-0143",
        "202.555.0143",
        "+12025550143",
        "A@example.com",
        "a@EXAMPLE.com",
    ]
    outputs = pseudonymize_texts(spark, texts)
    assert len({re.sub(r"\D", "", text)[-10:] for text in outputs[:3]}) == 1
    assert outputs[3].lower() == outputs[4].lower()
    assert (
        pseudonymize_texts(spark, texts[:1])
        == outputs[:1]
        != pseudonymize_texts(spark, texts[:1], b"another key")
    )


def test_text_without_personal_data_is_unchanged(spark):
    texts = [
        None,
        "",
        generate_prose(1),
        "Version 1.2.3.4.5 of 2024-02-28, 12:30:45; pi is 3.1415926535897932",
    ]
    texts += [
        "The secret: nothing. A token of Anna. Then std::vector<int> v; costs +15 or 1,000,000"
    ]
    texts += [
        "In 1929 Wall Street fell. Bearer bonds sold on the rue Vinte; 3 Roman road maps too"
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_resolves_collisions_in_small_value_space(spark):
    values = [str(number) for number in range(2000, 2500)]
    initial_candidates = {
        surrogate(KEY, "ssn", value, 0, GIVEN_NAMES) for value in values
    }
    assert len(initial_candidates) < len(values) and initial_candidates & set(values)
    entities_df = create_small_dataframe(
        spark, [("ssn", value) for value in values], "kind string, value string"
    )
    assignments_pdf = assign_surrogates(entities_df, KEY).toPandas()
    assert sorted(assignments_pdf.value) == values
    assert assignments_pdf.surrogate.is_unique and not set(
        assignments_pdf.surrogate
    ) & set(values)


def test_family_and_given_name_surrogates_do_not_collide(spark):
    initial_candidate = surrogate(KEY, "family_name", "quarl", 0, GIVEN_NAMES)
    given_names = {(FEMALE, "latin"): ["anna", initial_candidate]}
    rows = [("family_name", "quarl"), ("given_name", "anna")]
    assignments_df = assign_surrogates(
        create_small_dataframe(spark, rows, "kind string, value string"),
        KEY,
        given_names,
    )
    assert assignments_df.select("surrogate").distinct().count() == 2


def test_replaces_personal_data_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\d{16}|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{18,}|AKIA\w+"
    )
    docs = collect_sorted(queries.read_table(spark, sample_dir, "documents"))
    rows = collect_sorted(queries.personal_data_surrogates(spark, sample_dir))
    for row, doc in zip(rows, docs, strict=True):
        originals = pii_pattern.findall(doc.text)
        assert row.n_replaced == len(originals) and (row.text == doc.text) == (
            not originals
        )
        assert not any(value in row.text for value in originals)
