import math
from collections import Counter
from math import nan

import pytest

from farehouse.operators import sampling
from farehouse.operators.sampling import exact_sample, exact_split
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows, rows_of

NUM_ROWS = 30_000
DUPLICATE_ROW = (-1, "copy")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows where a third are duplicates of one row and the rest are distinct, some with nulls."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS `the number`",
        "CASE WHEN id % 3 = 0 THEN 'copy' WHEN id % 7 > 0 THEN string(id % 7) END AS kind",
    )


@pytest.mark.parametrize("size", [0, 1, 6_000, NUM_ROWS - 1, NUM_ROWS, NUM_ROWS + 1])
def test_samples_exact_size_without_replacement(rows, size):
    sample_counts = Counter(rows_of(exact_sample(rows, size, seed=1)))
    assert sample_counts.total() == min(size, NUM_ROWS) and sample_counts <= Counter(
        rows_of(rows)
    )


def test_sample_is_uniform_and_treats_duplicates_as_separate_rows(rows):
    sampled_rows = rows_of(exact_sample(rows, 6_000, seed=1))
    assert sampled_rows.count(DUPLICATE_ROW) == pytest.approx(2_000, abs=150)
    decile_counts = Counter(
        number * 10 // NUM_ROWS for number, _ in sampled_rows if number >= 0
    )
    assert list(decile_counts.values()) == pytest.approx([400] * 10, abs=80)


def test_sample_depends_on_seed_but_not_row_order(rows):
    sample_counts = Counter(rows_of(exact_sample(rows, 500, seed=1)))
    assert (
        Counter(rows_of(exact_sample(rows.repartition(5), 500, seed=1)))
        == sample_counts
    )
    assert Counter(rows_of(exact_sample(rows, 500, seed=2))) != sample_counts


def test_sample_is_independent_of_prefiltering_and_duplicate_block_size(
    spark, monkeypatch
):
    """The input is skewed: each distinct row occurs between 1 and 100,000 times."""
    skewed_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, 10000000 div id) AS number"
    )
    expected = rows_of(exact_sample(skewed_df, 300, seed=1))
    monkeypatch.setattr(sampling, "_COPY_BLOCK", 999)
    monkeypatch.setattr(sampling, "_SCREENING_CHANCE", 0)
    assert_same_rows(exact_sample(skewed_df, 300, seed=1), expected)


def test_sample_is_independent_of_sort_size_threshold(rows, monkeypatch):
    expected = rows_of(exact_sample(rows, 6_000, seed=1))
    monkeypatch.setattr(sampling, "_SORTED_TICKETS", 1)
    assert_same_rows(exact_sample(rows, 6_000, seed=1), expected)


def test_inclusion_probability_is_independent_of_duplicate_count(spark):
    df = spark.range(400_000).selectExpr(
        "id", "bigint(pow(20, id div 100000)) AS copies"
    )
    sampled_rows = rows_of(
        exact_sample(df.selectExpr("copies", "id div copies"), 8_000, seed=1)
    )
    group_counts = Counter(num_copies for num_copies, _ in sampled_rows)
    assert group_counts == pytest.approx(
        dict.fromkeys([1, 20, 400, 8_000], 2_000), abs=160
    )


def test_split_preserves_rows_and_is_independent_of_row_order(rows):
    split_counts = Counter(rows_of(exact_split(rows, 0.2, seed=42)))
    assert Counter(row[:-1] for row in split_counts.elements()) == Counter(
        rows_of(rows)
    )
    assert (
        sum(count for row, count in split_counts.items() if row[-1] == "test") == 6_000
    )
    assert split_counts[(*DUPLICATE_ROW, "test")] == pytest.approx(2_000, abs=150)
    assert (
        Counter(rows_of(exact_split(rows.repartition(5), 0.2, seed=42))) == split_counts
    )


@pytest.mark.parametrize(
    ("count", "share", "tests"), [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7)]
)
def test_split_rounds_test_set_size_up(spark, count, share, tests):
    values = [(nan,), (None,), (0.0,), (math.inf,)] * count
    split_df = exact_split(
        create_small_df(spark, values[:count], {"v": "double"}), share, seed=1
    )
    split_sizes = Counter(split_name for _, split_name in rows_of(split_df))
    assert (split_sizes["test"], split_sizes["train"]) == (tests, count - tests)


def test_sample_and_split_with_same_seed_is_unbiased_in_one_or_two_steps(rows):
    sample_df = exact_sample(rows, 3_000, seed=42)
    for split_df in (
        exact_split(rows, 0.2, 42, sample_size=3_000),
        exact_split(sample_df, 0.2, 42),
    ):
        assert_same_rows(split_df.drop("split_name"), sample_df)
        duplicate_splits = [
            row[-1] for row in rows_of(split_df) if row[:-1] == DUPLICATE_ROW
        ]
        assert duplicate_splits.count("test") / len(duplicate_splits) == pytest.approx(
            0.2, abs=0.05
        )


def test_rejects_invalid_sample_size_and_test_fraction(rows):
    with pytest.raises(ValueError, match="negative"):
        exact_sample(rows, -1, seed=1)
    with pytest.raises(ValueError, match="between"):
        exact_split(rows, 20, seed=1)
