from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, sequence, struct

from tallyframe.runtime import (
    SMALL_TABLE_SETTING,
    is_small_table,
    create_local_df,
    materialize,
    run_concurrently,
    get_shared_dir,
)
from tests.support import assert_rows_equal, collect_rows


def test_size_is_measured_in_bytes_not_rows(spark, configure):
    configure(SMALL_TABLE_SETTING, "1000")
    assert is_small_table(create_local_df(spark, [("x",)] * 10, "text string"))
    assert not is_small_table(create_local_df(spark, [("x" * 2000,)], "text string"))
    assert not is_small_table(
        spark.range(1).select(struct(sequence(col("id"), lit(500))))
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=sc)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_materialized_table_survives_loss_of_shuffle_files_and_cached_blocks(spark):
    random_df = materialize(
        spark.range(100)
        .repartition(4)
        .select(expr("reflect('java.lang.Math', 'random')"))
    )
    expected = collect_rows(random_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_rows_equal(random_df.select("*"), expected)


def test_run_concurrently_preserves_order_and_job_description_and_propagates_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setJobDescription("outer")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.job.description")
        ) == [1, "outer"]
    finally:
        sc.setJobDescription(None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
