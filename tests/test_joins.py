import pytest

from farehouse.operators.joins import join_lookup
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "broadcast_rows", [100, 2], ids=["small lookup", "large lookup"]
)
def test_join_lookup_handles_skewed_null_and_unmatched_keys(spark, broadcast_rows):
    join_keys = [7] * 50 + [None] * 30 + [99] * 40 + [1, 2, 3, 98]
    lookup_values = {
        7: "busy",
        None: "null",
        1: "one",
        2: "two",
        3: "three",
        4: "unused",
    }
    skewed_df = create_small_df(
        spark, enumerate(join_keys), {"id": "bigint", "key": "bigint"}
    )
    lookup_df = create_small_df(
        spark, lookup_values.items(), {"key": "bigint", "entry": "string"}
    )
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], broadcast_rows),
        [(row_id, key, lookup_values.get(key)) for row_id, key in enumerate(join_keys)],
    )
