"""Column statistics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from farehouse.functions.literals import identifier, text_literal
from farehouse.functions.numbers import is_finite
from farehouse.operators.grouping import aggregate, stack_records


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each numeric column: missing values, signs, range, mean and exact distinct count.

    Values are counted per column in a single pass, so a frequent value is shuffled only once per
    task. Bigints are also grouped by their exact value, since large ones lose precision as doubles.
    """
    dtypes = dict(df.dtypes)
    unpivoted = df.selectExpr(
        stack_records(
            {
                "place": str(i),
                "value": f"double({identifier(name)})",
                "whole": identifier(name) if dtypes[name] == "bigint" else "0L",
            }
            for i, name in enumerate(columns)
        )
    )
    value_counts = aggregate(
        unpivoted, ["place", "value", "whole"], "count(*) AS n"
    ).selectExpr(
        "place",
        "n",
        "value IS NULL AS is_null",
        f"if({is_finite('value')}, value, NULL) AS finite",
    )
    # Zero-count placeholders give every column an output row even if the input is empty.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS n", "true AS is_null", "double(NULL) AS finite"
    )
    return aggregate(
        value_counts.unionByName(placeholders),
        [f"array({', '.join(map(text_literal, columns))})[place] AS column_name"],
        "sum(if(is_null, n, 0)) AS null_rows",
        "sum(if(finite IS NULL AND NOT is_null, n, 0)) AS non_finite_rows",
        "sum(if(finite IS NULL, 0, n)) AS finite_rows",
        "sum(if(finite = 0, n, 0)) AS zero_rows",
        "sum(if(finite < 0, n, 0)) AS negative_rows",
        "count(finite) AS distinct_values",
        "min(finite) AS min_value",
        "max(finite) AS max_value",
        "try_divide(sum(finite * n), sum(if(finite IS NULL, 0, n))) AS mean_value",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise sample covariance and Pearson correlation of non-null columns in one pass.

    The correlation is null if either column is constant.
    """

    def build_pair_stats(col_a: str, col_b: str) -> dict[str, str]:
        a, b = identifier(col_a), identifier(col_b)
        std_product = f"stddev_samp({a}) * stddev_samp({b})"
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return {
            "variable_a": text_literal(col_a),
            "variable_b": text_literal(col_b),
            "row_count": "count(*)",
            "covariance": f"covar_samp({a}, {b})",
            "correlation": f"if({both_vary}, try_divide(covar_samp({a}, {b}), {std_product}), NULL)",
        }

    return df.selectExpr(
        stack_records(build_pair_stats(*pair) for pair in combinations(columns, 2))
    )
