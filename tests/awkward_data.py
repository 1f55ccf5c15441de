"""Small synthetic test datasets with far more data quality issues than any real extract."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyframe.survey.schema import FLOAT_COLUMNS, RESPONSE_SCHEMA, STAGE_LABELS
from tests.support import make_response, write_responses

# Levels that differ only in case, whitespace or Unicode normalization, plus two that exercise code point ordering.
_CATEGORY_LEVELS = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{ROCKET}",
    "none",
]
_CHOICES_BY_COLUMN = {
    "survey_year": [2023, 2024, 2026],
    "quarter": ["Q1", "Q2", "Q3", "Q4", "Q1", "Q4", "q3", "H1"],
    "company_size": ["small", "medium", "large", "Small"],
    "ai_adoption_stage": [
        "none",
        "pilot",
        "partial",
        "full",
        "pilot",
        "partial",
        "Full",
        "partial ",
    ],
    "ai_ethics_committee": ["no", "yes"],
    "data_privacy_level": ["low"],
    "ai_use_case": [None],
    "remarks": [None, "", " ", 'say "hi", then\\leave', "NA ", "ü" * 5000 + '"' * 3000],
    "revenue_growth_percent": [0.1],
    "cost_reduction_percent": [0.7],
    "hours_saved_weekly": [None, math.nan],
    "remote_staff_percent": [0.0, -0.0, 5.0],
    "company_age": [3, 20, 40, 41],
}
_INVALID_NUMBERS = ["about 50", "5%", "1d", "Infinity", "0x10", " ", "9" * 19]
_EDGE_CASE_FIELDS = [*_INVALID_NUMBERS, "1.5", "1e3", " +7 ", "-.5", "None", '"', 'a"b']


def _generate_value(rng: random.Random, name: str, dtype: str):
    if rng.random() < 0.08:
        return math.nan if dtype == "double" and rng.random() < 0.5 else None
    if name in _CHOICES_BY_COLUMN:
        return rng.choice(_CHOICES_BY_COLUMN[name])
    if name == "company_id":
        return 7 if rng.random() < 0.35 else rng.randrange(25)
    if dtype == "timestamp":
        before_midnight = datetime(2024, 3, 30, 23, 59, 59, tzinfo=UTC)
        return before_midnight + timedelta(
            seconds=rng.randrange(3), days=rng.randrange(3)
        )
    if dtype == "string":
        return rng.choice(_CATEGORY_LEVELS)
    if dtype == "bigint":
        return int(rng.lognormvariate(2, 1.2)) - (rng.random() < 0.05)
    return rng.lognormvariate(2, 1.2) * rng.choice([1] * 30 + [0, -1, 100])


def _generate_responses(rng: random.Random, ids: range) -> list[dict]:
    dtypes = {field.name: field.dataType.simpleString() for field in RESPONSE_SCHEMA}
    rows = [
        {name: _generate_value(rng, name, dtype) for name, dtype in dtypes.items()}
        | {"response_id": i}
        for i in ids
    ]
    duplicates = []
    for row in rng.sample(rows, len(rows) // 8):
        duplicates += [
            row,
            row | {"response_id": -row["response_id"]},
            row | {"ai_maturity_score": None},
            row | {"ai_maturity_score": math.nan},
            row | {"jobs_displaced": None, "jobs_created": 1},
            row | {"jobs_displaced": 1, "jobs_created": None},
        ]
    invalid_row = rows[0] | {"ai_adoption_stage": "test", "num_employees": 0}
    return [*rows, *duplicates, *[rows[1]] * (len(rows) // 2), invalid_row]


def csv_line(values: list) -> str:
    buffer = io.StringIO()
    fields = [
        f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
        for value in values
    ]
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_lines(rng: random.Random, rows: list[dict]) -> pa.Table:
    lines = [csv_line(list(row.values())) for row in rows]
    for field in _EDGE_CASE_FIELDS:
        lines += [f"1,{field}", f"1,2,3,Q1,,,,,,4,{field}", f"1,2,3,{field}"]
    for time in [
        "2025-02-30 10:00:00",
        "2025-1-1 1:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
    ]:
        lines.append(f"1,2,3,Q1,{time}")
    lines += [
        "",
        "," * 42,
        "," * 43,
        'x,"open',
        '"1"x,2',
        '"1","2"',
        '""',
        csv_line(RESPONSE_SCHEMA.names),
    ]
    rng.shuffle(lines)
    files = {"a.csv": lines[:40], "b.csv": lines[40:], "header_only.csv": []}
    numbered_lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, body in files.items()
        for line_no, line in enumerate(
            [csv_line(RESPONSE_SCHEMA.names), *body], start=1
        )
    ]
    return pa.Table.from_pylist(
        [{"line_id": line_id} | line for line_id, line in enumerate(numbered_lines)]
    )


def write_edge_case_dataset(data_dir: Path) -> Path:
    rng = random.Random(5)
    initial_rows = _generate_responses(rng, range(1, 321))
    timestamp_ties = [row | {"remarks": None} for row in initial_rows[:20]]
    write_responses(data_dir / "survey_responses.parquet", initial_rows)
    write_responses(
        data_dir / "later_extract.parquet",
        _generate_responses(rng, range(280, 360))
        + timestamp_ties
        + initial_rows[20:30],
    )
    pq.write_table(
        _generate_export_lines(rng, _generate_responses(rng, range(1, 81))),
        data_dir / "export_lines.parquet",
    )
    join_keys = ["a", "é", "", "unused"]
    values = [7.5, None, math.nan, 1.0]
    countries = {
        "country": join_keys,
        "readiness_index": values,
        "income_per_head_usd": values,
        "policy_stance": join_keys,
    }
    pq.write_table(pa.table(countries), data_dir / "country_index.parquet")
    benchmark_columns = [
        "benchmark_adoption_rate",
        "benchmark_maturity_score",
        "benchmark_productivity_change",
    ]
    industries = {"industry": join_keys} | dict.fromkeys(benchmark_columns, values)
    pq.write_table(pa.table(industries), data_dir / "industry_benchmarks.parquet")
    return data_dir


def write_learnable_dataset(data_dir: Path) -> Path:
    """Write responses whose measures and stage share a latent factor, with missing values, duplicates and unknown stages."""
    rng = random.Random(6)
    correlated_columns = [
        name for name in FLOAT_COLUMNS if name != "annual_revenue_usd_millions"
    ]
    rows = []
    for response_id in range(1500):
        latent = rng.random()
        measures = {
            name: 10 * latent + rng.gauss(0, 0.5 if name == "ai_adoption_rate" else 2)
            for name in correlated_columns
        }
        measures[rng.choice(correlated_columns)] = rng.choice([None, math.nan])
        stage = rng.choices(
            [list(STAGE_LABELS)[int(4 * latent)], None, "Full"], [98, 1, 1]
        )[0]
        year = rng.choice([2024, 2025, 2026, None])
        rows.append(
            make_response(
                response_id=response_id,
                survey_year=year,
                ai_adoption_stage=stage,
                **measures,
            )
        )
    edge_case_rows = [*rows[:30], {"response_id": 0}, make_response(num_employees=0)]
    write_responses(data_dir / "survey_responses.parquet", rows + edge_case_rows)
    return data_dir
