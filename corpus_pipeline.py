"""Turn raw documents into sharded training data: quality-filter, deduplicate, decontaminate, mix and shard them.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and runs on
the full output of the previous stage. All columns, including extra ones, pass through unchanged; only the last stage
adds columns. Empty input gives empty output. The filters keep or drop rows with the same id (including null) together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.jobs import GOOD, SHARDS, cycling_weights, read_ratings, read_table
from tallyframe.llm.mixing import plan_mix
from tallyframe.llm.near_duplicates import find_near_duplicates
from tallyframe.llm.quality_classifier import fit_quality_model, grade_documents
from tallyframe.llm.selection import exclude_documents, deduplicate_by_doc_id
from tallyframe.llm.sharding import assign_shards, build_uniform_tree
from tallyframe.runtime import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are more likely to be toxic or low quality than good."""
    grades = grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, sf_dir)), min_grade=GOOD
    )
    return exclude_documents(docs, grades.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the lowest id in each near-duplicate cluster."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), find_near_duplicates(docs).filter(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items. Documents with no words are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to its target share. Documents with no words are dropped."""
    return plan_mix(docs, cycling_weights, shards=SHARDS).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add region, rack, shard and slot columns, overwriting any existing columns with those names."""
    return assign_shards(docs, build_uniform_tree(SHARDS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
