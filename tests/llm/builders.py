"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.scratch import create_small_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
_SYLLABLES = "ba ce di fo gu ha jé ki lo mü".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, with short words recurring often and long words rarely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with each of ``extra_columns`` set to 'x'."""
    df = create_small_df(spark, rows, {"doc_id": "bigint", "text": "string"})
    return df.coalesce(2).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in extra_columns)
    )


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write a Parquet table with ``rows`` filling its leading columns, and return the directory."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
