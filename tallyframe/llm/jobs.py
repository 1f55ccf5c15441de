"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables, and returns a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    when,
)

from tallyframe.llm.cross_entropy import cross_entropy_difference
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.language_id import fit_language_model, identify_languages
from tallyframe.llm.line_dedup import remove_repeated_lines
from tallyframe.llm.mixing import plan_mix
from tallyframe.llm.near_duplicates import SimilarityRule, find_near_duplicates
from tallyframe.llm.quality_classifier import fit_quality_model, grade_documents
from tallyframe.llm.quality_rules import apply_quality_rules, build_language_references
from tallyframe.llm.sharding import assign_shards, compute_placement, build_uniform_tree
from tallyframe.llm.text import null_to_empty
from tallyframe.llm.url_rules import (
    ALLOW,
    BLOCK,
    HostRule,
    apply_url_rules,
    mine_block_rules,
    split_url,
)
from tallyframe.operators.joins import join_lookup

SHARDS = 8
TOXIC, POOR, GOOD = range(3)
HOST_RULES = (
    HostRule(ALLOW, "com", "/"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"),
    HostRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign sources the repeating weights 1, 2, 3, 1, 2, 3 and so on."""
    return [index % 3 + 1 for index in range(len(sources))]


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as (doc_id, grade), where toxic < poor < good. The grade is null if neither label sets it."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(col("quality") == 0, POOR)
        .when(col("quality") == 1, GOOD)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with cycling source weights."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights, shards=SHARDS
    )
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, size and checksum, and its assignment if one more shard were added."""
    text_bytes = null_to_empty("text").cast("binary")
    checksums = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    shard_after_resize = compute_placement(
        col("doc_id").cast("long"), build_uniform_tree(SHARDS + 1)
    )["shard"].alias("grown_shard")
    return assign_shards(checksums, build_uniform_tree(SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
        "region",
        "rack",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark items, with the matched spans and a digest of the item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "spans"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels, then predict each document's expected grade and its probability of being good."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), min_grade=GOOD
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and histogram distance from the reference for its language."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, build_language_references(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the host rules, falling back to rules mined from pages of toxic and poor documents.

    The last segment of a page's URL path is its document id, which is the join key for the labels.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(split_url("url")[1], r"/(\d+)(?:\.\w+|/)?$", 1).try_cast(
        "long"
    )
    labeled_pages = join_lookup(
        pages.select("url", doc_id.alias("doc_id")),
        read_ratings(spark, data_dir),
        ["doc_id"],
        "inner",
    )
    return apply_url_rules(
        pages,
        mine_block_rules(labeled_pages.withColumn("blocked", col("grade") < GOOD)),
        HOST_RULES,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "byte_shares"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets are at least 80% similar, and flag the first in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityRule(shingle_words=2, percent=80),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between models of the good documents and of the corpus."""
    good_ratings = read_ratings(spark, data_dir).filter(col("grade") == GOOD)
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), good_ratings
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines and runs of lines removed, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


JOBS = (
    source_mix,
    quality_grades,
    target_likeness,
    deduplicated_lines,
    quality_rule_verdicts,
    url_verdicts,
    shard_placement,
    benchmark_contamination,
    predicted_languages,
    near_duplicate_groups,
)
