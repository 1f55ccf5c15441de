"""Filter out rejected documents and deduplicate by id, preserving the input schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import materialize_to_parquet


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` appears in ``rejected``, using a null-safe anti join."""
    return join_lookup(
        _pack_rows(docs),
        materialize_to_parquet(rejected.select("doc_id")),
        ["doc_id"],
        "anti",
    ).select("row.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest row hash for each ``doc_id``. All rows with a null id are kept."""
    id_counts = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("rows"))
    )
    duplicate_ids = materialize_to_parquet(
        id_counts.filter("rows > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_rows, unique_rows = (
        join_lookup(_pack_rows(docs), duplicate_ids, ["doc_id"], how)
        for how in ("semi", "anti")
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")
