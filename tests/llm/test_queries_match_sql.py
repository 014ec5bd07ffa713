"""Check that the queries match brute-force reference SQL on full tables."""

import pytest

from farehouse.llm import queries, sql
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
}


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_rows(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_quality_counts(spark, data_dir):
    counts_df = queries.quality_scores(spark, data_dir).drop("kept", "log_ratio")
    assert_matches_sql(counts_df, data_dir, sql.QUALITY_COUNTS)
