"""Fuzz tests comparing JSON parsing with Python's parser on randomly corrupted synthetic data."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farehouse.plans.bronze.audits import profile_json_fields
from farehouse.plans.bronze.convert import get_accepted_rows, convert_records
from farehouse.schemas import TRIP_COLUMNS, TRIP_FIELDS
from farehouse.sources.exports import EXPORT_SCHEMAS
from tests.builders import make_dataframe, record
from tests.compare import assert_same_rows

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\n.-+eT019',
    "",
    "null",
    "true",
    "NaN",
    "'",
    "//",
    "é",
    "\\u0031",
    "{}",
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    quoted_record = json.dumps(
        {name: str(value) for name, value in json.loads(record()).items()}
    )
    seed_records = [
        record(),
        quoted_record,
        record(meter={"log": [1, "x"]}),
        '{"vendorID":2.5}',
        "{}",
    ]
    corrupted = []
    for _ in range(6_000):
        text = rng.choice(seed_records)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(JSON_FRAGMENTS)
                + text[offset + rng.randint(0, 2) :]
            )
        corrupted.append(text)
    edge_values = ["0.49999999999999999999", "9223372036854775807.0", "7" * 45]
    edge_values += ["1e999", "-1e999", "-1e-999", '"Infinity"']
    return corrupted + [
        f'{{"{name}":{n}}}' for name in ("vendorID", "extra") for n in edge_values
    ]


@pytest.fixture(scope="module")
def records(spark, texts):
    rows = (
        {"file_path": "file", "file_row": row_index, "record_json": text}
        for row_index, text in enumerate(texts)
    )
    return make_dataframe(spark, rows, EXPORT_SCHEMAS["staged_records"])


def parse_json_object(text):
    try:
        value = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_to_bronze_type(value, sql_type):
    """Cast a value to its bronze column type, raising ValueError if it cannot be cast."""
    if value is None or sql_type == "string" and isinstance(value, str):
        return value
    text = str(value)
    if sql_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}(-\d\d){2}[ T]\d\d(:\d\d){2}.*", text
    ):
        timestamp_format = (
            "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
        )
        return datetime.strptime(text.replace("T", " "), timestamp_format)
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
        if sql_type == "double":
            return float(text)
        if sql_type == "bigint" and math.isfinite(float(text)):
            rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
            if -(2**63) <= rounded < 2**63:
                return rounded
    raise ValueError(text)


def test_accepted_records_match_reference_parser(texts, records):
    expected = []
    for row_index, fields in enumerate(map(parse_json_object, texts)):
        if fields is not None:
            try:
                values = [
                    cast_to_bronze_type(fields.get(field.source), field.sql_type)
                    for field in TRIP_FIELDS
                ]
            except ValueError:
                continue
            expected.append((row_index, *values))
    accepted_rows = (
        get_accepted_rows(convert_records(records))
        .select("file_row", *TRIP_COLUMNS)
        .collect()
    )
    assert [texts[row[0]] for row in set(accepted_rows) ^ set(expected)] == []


def test_json_profile_counts_every_field(texts, records):
    expected = Counter()
    for fields in map(parse_json_object, texts):
        if fields is None:
            expected[None, "unreadable"] += 1
        else:
            expected.update(
                (name, JSON_TYPES[type(value)]) for name, value in fields.items()
            )
    assert_same_rows(
        profile_json_fields(records).select("field_name", "json_type", "record_count"),
        ((*field, count) for field, count in expected.items()),
    )
