"""Small synthetic source tables covering edge cases and data quality defects."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq

from spend_outcomes.domain import SCORES
from spend_outcomes.sources import schemas

FILES_PER_TABLE = 3
HOT_CODE = "100"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PROFILE_INPUTS_TYPE = pa.list_(
    pa.struct([("category", pa.string()), ("per_capita", pa.float64())])
)

# Maps each category to the share of municipalities that report it. "Urbanismo" is never reported.
_CATEGORIES = {
    "Educação": 0.95,
    "Saúde": 0.95,
    "Cultura": 0.7,
    "Administração": 0.8,
    "Saneamento Básico": 0.2,
    "EDUCAÇÃO": 0.15,
    "Cultura ": 0.15,
    normalize("NFD", "Saúde"): 0.15,
    "a.b `c` d'e \\ {f}": 0.4,
    "score_overall": 0.3,
    "": 0.1,
    " \t\N{NO-BREAK SPACE}": 0.1,
    None: 0.1,
}
_START_TIME = datetime(2024, 2, 25, tzinfo=UTC)

Tables = dict[str, list[tuple]]


def write_tables(source_dir: Path, tables: Tables) -> str:
    """Write each source table as multiple Parquet files; omitted tables are written empty."""
    for table_name in schemas.SCHEMAS:
        for part in range(FILES_PER_TABLE):
            write_file(
                source_dir,
                table_name,
                f"part-{part}",
                tables.get(table_name, [])[part::FILES_PER_TABLE],
            )
    return str(source_dir)


def write_file(
    source_dir: Path, table_name: str, file_stem: str, rows: list[tuple]
) -> None:
    """Add one Parquet file to a source table."""
    columns = schemas.SCHEMAS[table_name]
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(dtype, _PROFILE_INPUTS_TYPE))
            for column, dtype in columns.items()
        ]
    )
    path = source_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate skewed tables: one municipality has a third of the candidate and spending rows."""
    rng = Random(seed)
    codes = [str(code) for code in range(100, 1000, 10)]
    wealth_by_code = {code: rng.gauss(0, 1) for code in codes}
    tables = {
        schemas.CANDIDATES: _generate_candidates(rng, wealth_by_code),
        schemas.SPENDING: _generate_spending(rng, wealth_by_code),
        schemas.MUNICIPALITIES: _generate_register(rng, codes),
        schemas.POPULATION: _generate_population(rng, codes),
        schemas.STATES: [
            (1, "QA"),
            (2, "ZB"),
            (2, "AB"),
            (3, "ALL"),
            (4, None),
            (None, "XX"),
        ],
        schemas.REVISIONS: _generate_revisions(rng, codes),
        schemas.PROFILES: _generate_profiles(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
    return tables


def _maybe_inject_defect(rng: Random, value: object, *defects: object) -> object:
    return rng.choice(defects) if rng.random() < 0.08 else value


def _generate_timestamp(rng: Random) -> datetime:
    return _START_TIME + timedelta(hours=rng.randrange(0, 90, 6))


def _generate_candidates(rng: Random, wealth_by_code: dict[str, float]) -> list[tuple]:
    codes = [*wealth_by_code, None, "", " 110", "unregistered"]
    candidate_codes = [
        code for code in codes if code != "120" for _ in range(rng.randint(1, 14))
    ]
    rows = []
    for index, code in enumerate(
        candidate_codes + [HOT_CODE] * (len(candidate_codes) // 2)
    ):
        mean_score = 500 + 40 * wealth_by_code.get(code, 0)
        scores = [
            _maybe_inject_defect(
                rng, round(rng.gauss(mean_score, 25), 1), None, nan, inf, -inf, 0.0
            )
            for _ in SCORES
        ]
        age = _maybe_inject_defect(rng, rng.randint(15, 19), None, -1, 14, 20, 999)
        if code == "130":
            scores = [nan] * len(SCORES)
        rows.append((3 * index, code, age, *scores, _generate_timestamp(rng)))
    return rows


def _generate_spending(rng: Random, wealth_by_code: dict[str, float]) -> list[tuple]:
    rows = [
        ("140", "", 5.0),
        ("150", "Never paid", nan),
        ("130", "Only where unscored", 9.0),
    ]
    for code in [
        *(code for code in wealth_by_code if code != "140"),
        None,
        "unregistered",
    ]:
        base_amount = 1e5 * 1.5 ** wealth_by_code.get(code, 0)
        for category, reporting_rate in _CATEGORIES.items():
            if rng.random() < reporting_rate:
                amount = round(base_amount * rng.lognormvariate(0, 0.5), 2)
                amount = _maybe_inject_defect(
                    rng, amount, None, nan, inf, 0.0, -0.0, -amount, 90 * amount
                )
                rows.append((code, category, amount))
                if category == "Saúde" and amount:
                    rows.append((code, "Clinics", amount * rng.uniform(0.29, 0.31)))
    hot_key_rows = [
        (HOT_CODE, rng.choice(["Educação", "Saúde"]), round(rng.uniform(1e4, 2e5), 2))
        for _ in range(len(rows) // 2)
    ]
    return rows + hot_key_rows


def _generate_register(rng: Random, codes: list[str]) -> list[tuple]:
    row_codes = [code for code in codes if code != "160"] + [None, "170", "180", "190"]
    names = ["Vila Nova", " Vila Nova", "Água Fria", "Zabelê", None]
    return [
        (
            code,
            _maybe_inject_defect(rng, code and code[:-1], None),
            rng.choice(names),
            _maybe_inject_defect(rng, rng.choice([1, 1, 1, 2, 3, 4]), None, 99),
        )
        for code in row_codes
    ]


def _generate_population(rng: Random, codes: list[str]) -> list[tuple]:
    row_codes = [code for code in codes if code not in (HOT_CODE, "200")] + [
        None,
        "170",
        "210",
        "220",
    ]
    size_bands = ["9 a 25 mil", "9 a 25 mil", "até 4 mil", ""]
    return [(HOT_CODE, 1500, "9 a 25 mil")] + [
        (
            code,
            _maybe_inject_defect(rng, rng.randint(900, 2000), None, 0),
            _maybe_inject_defect(rng, rng.choice(size_bands), None, "ALL"),
        )
        for code in row_codes
    ]


def _generate_revisions(rng: Random, codes: list[str]) -> list[tuple]:
    return [
        (
            revision_id,
            rng.choice([*codes[:15], None, "unregistered"]),
            rng.choice(["Educação", "Saúde", "Cultura ", "", "Brand new", None]),
            _maybe_inject_defect(rng, round(rng.uniform(0, 1e5), 2), None, nan, -inf),
            rng.random() < 0.25,
            _generate_timestamp(rng),
            rng.choice([None, "typing\nerror"]),
        )
        for revision_id in range(200)
    ]


def _generate_profiles(rng: Random) -> list[tuple]:
    def generate_entry() -> dict:
        amount = rng.choice([None, 0.0, *(rng.uniform(0, 200) for _ in range(6))])
        return {
            "category": rng.choice([*_CATEGORIES, "Unknown"]),
            "per_capita": _maybe_inject_defect(rng, amount, nan, -inf, -1.0, 1e12),
        }

    populated_inputs = [
        [generate_entry() for _ in range(rng.randint(1, 12))] for _ in range(60)
    ]
    all_inputs = [None, [], [None], *populated_inputs]
    return [
        (profile_id, _generate_timestamp(rng), None, inputs)
        for profile_id, inputs in enumerate(all_inputs)
    ]
