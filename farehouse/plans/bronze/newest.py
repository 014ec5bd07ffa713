"""Select the latest load from a bronze table. All rows of a load share one ``load_timestamp``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LatestLoadSplit:
    """The latest load's rows and label, and the rows from all earlier loads."""

    rows: DataFrame
    label: str
    older_rows: DataFrame


def split_latest_load(bronze_df: DataFrame) -> LatestLoadSplit:
    """Split the latest load from earlier loads, using literal filters to enable file skipping."""
    [[latest_timestamp]] = bronze_df.selectExpr("max(load_timestamp)").collect()
    if latest_timestamp is None:
        return LatestLoadSplit(bronze_df, "no_load", bronze_df)
    timestamp_literal = f"timestamp_ntz'{latest_timestamp.isoformat()}'"
    return LatestLoadSplit(
        rows=bronze_df.filter(f"load_timestamp = {timestamp_literal}"),
        label=f"load_{latest_timestamp:%Y%m%d_%H%M%S_%f}",
        older_rows=bronze_df.filter(f"load_timestamp < {timestamp_literal}"),
    )
