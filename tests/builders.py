"""Builders for small test inputs. All trips, files and records are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.scratch import create_small_df
from farehouse.schemas import DROPOFF, PICKUP, SOURCE_SCHEMA, TRIP_FIELDS
from farehouse.tables import BRONZE_TRIPS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "nanos": pa.timestamp("ns"),
}

JANUARY_FILE = "yellow/puYear=2019/puMonth=1/trips.parquet"

parse_timestamp = datetime.fromisoformat


def make_trip(
    pickup: str = "2019-01-06 10:00:00", minutes: float = 15, **overrides
) -> dict:
    """Build a bronze row whose default values pass every cleaning rule."""
    return {
        "vendor_id": 1,
        PICKUP: parse_timestamp(pickup),
        DROPOFF: parse_timestamp(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pu_location_id": 10,
        "do_location_id": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
        "load_timestamp": parse_timestamp("2019-01-10 04:00:00"),
    } | overrides


def make_source_row(**overrides) -> dict:
    """Build the default trip in the standard staged file schema."""
    row = {field.source: make_trip()[field.target] for field in TRIP_FIELDS}
    strings = {
        name: str(row[name])
        for name, dtype in SOURCE_SCHEMA.items()
        if dtype == "string"
    }
    return row | strings | overrides


def record(**overrides) -> str:
    """Build the default trip as a JSON record."""
    fields = {field.source: make_trip()[field.target] for field in TRIP_FIELDS}
    return json.dumps(fields | overrides, default=str)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = BRONZE_TRIPS.columns,
) -> DataFrame:
    return create_small_df(
        spark, ([row[name] for name in columns] for row in rows), columns
    )


def make_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(rows), schema)


def write_file(
    path: Path,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = SOURCE_SCHEMA,
    **options,
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path, **options)
    return path


def make_edge_case_trips() -> list[dict]:
    """Build bronze rows with boundary values, per-column nulls, NaN/infinity and duplicates."""
    return [
        *(make_trip(**{field.target: None}) for field in TRIP_FIELDS),
        *(
            make_trip(fare_amount=fare)
            for fare in (0.0, 0.01, 499.99, 500.0, -5.0, nan, inf)
        ),
        *(make_trip(trip_distance=miles) for miles in (0.0, 0.01, 99.99, 100.0, nan)),
        *(make_trip(passenger_count=passengers) for passengers in (-1, 0, 6, 7)),
        *(make_trip(minutes=minutes) for minutes in (-3, 0, 0.5, 240, 240.9, 241)),
        make_trip("2019-01-06 10:00:59", minutes=1 / 60),
        make_trip("2019-03-10 02:30:15", minutes=60),
        make_trip("2019-11-03 01:45:00", minutes=30),
        make_trip("1969-12-31 23:59:59.500", minutes=1 / 60),
        make_trip("2041-08-17 14:24:45"),
        make_trip(
            "2019-05-06 03:00:00", payment_type=4, tip_amount=nan, total_amount=nan
        ),
        make_trip("2019-05-07 04:00:00", payment_type=5, total_amount=-inf),
        make_trip(
            "2019-05-08 05:00:00", payment_type=77, tip_amount=None, total_amount=None
        ),
        make_trip(pu_location_id=2**62, vendor_id=2**62),
        make_trip(pu_location_id=2**62 + 1, vendor_id=2**62 + 1),
        make_trip(extra=0.0, tolls_amount=nan),
        make_trip(
            extra=-0.0,
            tolls_amount=nan,
            load_timestamp=parse_timestamp("2019-09-01 04:00:00"),
        ),
        make_trip(store_and_fwd_flag="n "),
        *[make_trip(vendor_id=None, fare_amount=-10.0, total_amount=-13.3)] * 2,
        *[
            make_trip(
                "2019-02-01 08:00:00",
                load_timestamp=parse_timestamp("2020-06-01 00:00:00"),
            )
        ]
        * 30,
        make_trip(
            "2018-07-04 12:00:00",
            payment_type=88,
            load_timestamp=parse_timestamp("2020-06-01 00:00:00"),
        ),
        make_trip(
            "2019-01-01 00:59:59", load_timestamp=parse_timestamp("2019-01-15 01:00:00")
        ),
        make_trip(
            "2019-01-01 00:00:00",
            load_timestamp=parse_timestamp("2019-01-15 01:00:00.000001"),
        ),
    ]


def make_edge_case_staged_trips() -> list[dict]:
    """Build exported staged rows with edge-case numeric strings and file paths."""
    numeric = [
        " 2 ",
        "2.",
        ".5",
        "-0.5",
        "+1e1",
        "9223372036854775807",
        "9223372036854775808",
    ]
    invalid = [
        "",
        " ",
        "\t2",
        "2\n",
        "1d",
        "NaN",
        "Infinity",
        "1_0",
        "٣",
        ".",
        "1e",
        "1e400",
    ]
    paths = [
        f"{JANUARY_FILE}\n",
        "puYear=2019/.parquet",
        "puYear=20190/a.parquet",
        "puYear=2019",
    ]
    rows = [
        *((JANUARY_FILE, make_source_row(vendorID=text)) for text in numeric + invalid),
        *(
            (JANUARY_FILE, make_source_row(improvementSurcharge=text))
            for text in numeric + invalid[:-1]
        ),
        *((path, make_source_row()) for path in paths),
        (
            "puYear=2019/all bad.parquet",
            make_source_row(doLocationId="x", paymentType="y"),
        ),
        (JANUARY_FILE, make_source_row(totalAmount=nan, paymentType="6")),
        (JANUARY_FILE, dict.fromkeys(SOURCE_SCHEMA)),
    ]
    return [
        {name.lower(): value for name, value in row.items()}
        | {
            "file_path": path,
            "file_row": row_index,
            "puyear": 2019,
            "pumonth": row_index % 3 or None,
        }
        for row_index, (path, row) in enumerate(rows)
    ]


def make_edge_case_records() -> list[dict]:
    """Build exported JSON records, many of them deliberately malformed."""
    payloads = [
        *(
            None,
            "",
            "null",
            "{}",
            " {} ",
            "[]",
            "7",
            record()[:-1],
            record() + " x",
            record() * 2,
        ),
        *(
            f"{record()},{record()}",
            f"[{record()}]",
            '""',
            "{'extra': 1}",
            '{"log": [1',
            "{}]",
        ),
        *('{"vendorID":2},{"vendorID":3}]', '{"vendorID":4},null] junk', "]"),
        *(
            record(vendorID=value)
            for value in (2.5, " 2 ", "", True, [1], {"a": 1}, 1e30, None)
        ),
        *(record(storeAndFwdFlag=value) for value in (1, False, ["N"], "", " y", None)),
        *(
            record(tpepPickupDateTime=value)
            for value in (
                "2019-03-10T02:30:00",
                "2019-01-06 10:00:00.123456",
                "2019-01-06 10:00:00.1234567",
                "2019-02-29 10:00:00",
                "2019-01-06 24:00:00",
                "2019-01-06",
                "2019-01-06 10:00:00Z",
                1546768800,
            )
        ),
        record(VendorID="x", meter={"vendorID": "x"}),
        '{"a.b": 1, "": 2}',
    ]
    return [
        {"file_path": JANUARY_FILE, "file_row": row_index, "record_json": payload}
        for row_index, payload in enumerate(payloads)
    ]
