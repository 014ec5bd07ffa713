"""Named row-level data quality rules for filtering valid rows and reporting failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.functions.literals import text_literal
from farehouse.operators.grouping import aggregate, stack_records


@dataclass(frozen=True)
class Rule:
    """A SQL predicate each row must satisfy, and the columns it checks. A null result fails."""

    name: str
    condition: str
    columns: tuple[str, ...]

    @property
    def fails(self) -> str:
        return f"(({self.condition}) IS NOT TRUE)"

    @property
    def meets_null(self) -> str:
        return "(" + " OR ".join(f"{column} IS NULL" for column in self.columns) + ")"


def passes_all(rules: Sequence[Rule]) -> str:
    """Combine the rules with a plain AND so Spark can push simple range filters into the scan."""
    return "(" + " AND ".join(f"({rule.condition})" for rule in rules) + ")"


def get_failed_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that fail any rule, with the comma-separated rule names in ``failed_rules``."""
    name_exprs = ", ".join(
        f"if({rule.fails}, {text_literal(rule.name)}, NULL)" for rule in rules
    )
    failed_df = df.filter(f"{passes_all(rules)} IS NOT TRUE")
    return failed_df.selectExpr("*", f"concat_ws(',', {name_exprs}) AS failed_rules")


def build_rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count each rule's failures: in total, with null input, and as a row's only or first failure.

    A single pass counts rows by failure pattern; the report is derived from that small aggregate.
    """
    fail_cols = [f"fails_{i}" for i in range(len(rules))]
    pattern_counts = aggregate(
        df,
        [f"{rule.fails} AS {name}" for rule, name in zip(rules, fail_cols)]
        + [f"{rule.meets_null} AS null_{i}" for i, rule in enumerate(rules)],
        "count(*) AS pattern_rows",
    )

    def count_failures(
        i: int, must_pass: Sequence[str] = (), predicate: str = "true"
    ) -> str:
        condition = " AND ".join(
            [fail_cols[i], predicate, *(f"NOT {name}" for name in must_pass)]
        )
        return f"coalesce(sum(if({condition}, pattern_rows, 0)), 0)"

    return pattern_counts.selectExpr(
        stack_records(
            {
                "rule_name": text_literal(rule.name),
                "failed_rows": count_failures(i),
                "null_rows": count_failures(i, predicate=f"null_{i}"),
                "only_rule_rows": count_failures(i, fail_cols[:i] + fail_cols[i + 1 :]),
                "first_rule_rows": count_failures(i, fail_cols[:i]),
                "failed_share": f"{count_failures(i)} / sum(pattern_rows)",
            }
            for i, rule in enumerate(rules)
        )
    )
