"""Corpus table access and DataFrame helpers shared by all operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc_nulls_last, expr, row_number

from farehouse.functions.literals import identifier


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per ``doc_id``, and all null-id rows.

    Ids are usually unique, so check the id column first to avoid shuffling the text unnecessarily.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs
    tiebreaker = expr(f"to_json(struct({', '.join(map(identifier, docs.columns))}))")
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(desc_nulls_last("text"), tiebreaker)
    deduplicated = docs_with_id.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} = 1"
    )
    return deduplicated.drop(rank_col).union(docs.filter("doc_id IS NULL"))


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a narrow lookup with one row per key, using a shuffle hash join.

    The hint keeps the plan the same at any size and avoids sorting the wide rows. Without it, Spark
    would broadcast a lookup that is small on disk, though compressed ids are much larger in memory.
    """
    return df.join(lookup_df.hint("shuffle_hash"), join_key, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
