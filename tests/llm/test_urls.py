"""Tests for URL rule evaluation."""

from random import Random

from spend_outcomes.llm import queries
from spend_outcomes.llm.__main__ import main
from spend_outcomes.llm.filters.urls import evaluate_url_rules
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm import brute_force
from tests.support.compare import to_sorted_rows
from tests.support.sessions import SMALL_GROUPS_CONF, configured

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict", "n_rules")
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://example.org?next=/es/",
    "http://a.com#/de/",
    "x?y=http://É.com/de/\n\U0010ffff?z://b.org/",
    "http://.org/",
    "http://example.org/en/1" + "9" * 100_000,
]


def create_pages_df(spark, rows):
    return create_small_dataframe(spark, rows, "page_id long, url string")


def create_rules_df(spark, rules):
    return create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )


def compute_expected_rows(pages, rules):
    return [(page_id, *brute_force.judge_url(url, rules)) for page_id, url in pages]


def test_handles_edge_case_urls_duplicates_null_ids_and_column_collisions(spark):
    pages = [
        (None, "http://a.com/de/"),
        *[(-1, "http://example.org/es/")] * 2,
        *enumerate(EDGE_CASE_URLS),
    ]
    pages_df = create_pages_df(spark, pages).selectExpr(
        "*", "1 AS host", "NULL AS rule", "'x' AS key"
    )
    result_df = evaluate_url_rules(pages_df, create_rules_df(spark, queries.URL_RULES))
    assert to_sorted_rows(result_df, *RESULT_COLUMNS) == compute_expected_rows(
        pages, queries.URL_RULES
    )


def test_handles_deeply_nested_rules_across_blocks_with_url_skew(spark):
    rng = Random(3)

    def generate_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, max_depth)))
        return host, "".join(
            rng.choices(["/x", "/xy", "/"], k=rng.randint(0, max_depth))
        )

    rule_keys = sorted({generate_host_and_path(3) for _ in range(200)})
    rules = [(*rule_key, rng.choice(["allow", "block"])) for rule_key in rule_keys]
    urls = ["http://" + "".join(generate_host_and_path(4)) for _ in range(400)] + [
        "http://b.a/x/x"
    ] * 200
    with configured(spark, SMALL_GROUPS_CONF | {"spark.sql.adaptive.enabled": "false"}):
        actual = to_sorted_rows(
            evaluate_url_rules(
                create_pages_df(spark, enumerate(urls)), create_rules_df(spark, rules)
            ),
            *RESULT_COLUMNS,
        )
    assert actual == compute_expected_rows(enumerate(urls), rules)


def test_handles_malformed_and_conflicting_rules(spark):
    rules = [
        (None, "/", "allow"),
        ("a", "/x", None),
        ("A", None, "allow"),
        ("a", "", "block"),
    ]
    pages_df = create_pages_df(spark, enumerate(["x://a/x", "x:///"]))
    result_df = evaluate_url_rules(
        pages_df, create_rules_df(spark, rules), default="block"
    )
    assert to_sorted_rows(result_df, "page_id", "rule", "verdict") == [
        (0, "a", "block"),
        (1, None, "block"),
    ]


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_pages_df(spark, [(1, "x://a/")])
    assert (
        evaluate_url_rules(pages_df, create_rules_df(spark, [])).first().verdict
        == "allow"
    )
    assert evaluate_url_rules(
        create_pages_df(spark, []), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()


def test_cli_saves_verdicts_for_sample_pages(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--source", sample_dir, "--save", f"{tmp_path}/verdicts"])
    pages = to_sorted_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "url"
    )
    actual = to_sorted_rows(spark.read.parquet(f"{tmp_path}/verdicts"), *RESULT_COLUMNS)
    assert actual == compute_expected_rows(pages, queries.URL_RULES)
