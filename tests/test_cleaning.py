import math
import re

import pytest
from pyspark.sql.functions import lit

from tallyframe.operators import duplicates
from tallyframe.operators.duplicates import (
    count_duplicates,
    distinct_rows,
    count_key_versions,
)
from tallyframe.operators.gaps import (
    impute_group_medians,
    fill_missing,
    compute_medians,
)
from tallyframe.plans import outliers, summaries
from tallyframe.runtime import create_local_df
from tallyframe.sources.store import Store
from tallyframe.survey import exploration
from tallyframe.survey.cleaning import (
    audit_cleaning,
    clean_responses,
    filter_valid_responses,
)
from tallyframe.survey.quality import (
    audit_responses,
    list_investment_mismatches,
    list_invalid_responses,
)
from tallyframe.survey.tables import CLEAN_STORE_SETTING, read_clean, read_raw
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_response,
    make_responses_df,
    collect_rows,
    measure_shuffle_bytes,
)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        make_response(response_id=1, ai_maturity_score=0.2),
        make_response(response_id=2, ai_maturity_score=0.2),
        make_response(
            response_id=3,
            ai_maturity_score=0.8,
            years_using_ai=10,
            ai_adoption_stage="partial",
        ),
        make_response(response_id=4, ai_maturity_score=0.9, years_using_ai=11),
        make_response(response_id=5, ai_maturity_score=0.9, num_employees=0),
        make_response(
            response_id=6, ai_maturity_score=0.9, annual_revenue_usd_millions=0.0
        ),
        make_response(
            response_id=7,
            ai_maturity_score=0.6,
            annual_revenue_usd_millions=math.nan,
            ai_adoption_stage="full",
        ),
        make_response(
            response_id=8,
            ai_maturity_score=math.nan,
            years_using_ai=None,
            ai_adoption_stage=None,
        ),
    ]
    return make_responses_df(spark, rows)


def test_medians_are_computed_after_validation_and_before_deduplication(raw):
    clean_df = clean_responses(raw).select(
        "ai_maturity_score", "revenue_per_employee", "high_adoption"
    )
    assert_rows_equal(
        clean_df,
        [(0.2, 1e5, False), (0.8, 1e5, True), (0.6, None, True), (0.4, 1e5, False)],
    )


def test_cleaning_is_idempotent_and_preserves_unknown_columns(raw):
    clean_df = clean_responses(raw.withColumn("added.later", lit("kept")))
    recleaned_df = clean_responses(clean_df)
    assert "added.later" in clean_df.columns
    assert recleaned_df.columns == clean_df.columns
    assert_rows_equal(recleaned_df, collect_rows(clean_df))


def test_validation_splits_input_into_valid_and_invalid_rows(raw):
    assert sorted(row.response_id for row in filter_valid_responses(raw).collect()) == [
        1,
        2,
        3,
        7,
        8,
    ]
    flags_df = list_invalid_responses(raw).select(
        "years_exceed_age", "bad_employees", "bad_revenue"
    )
    assert_rows_equal(
        flags_df, [(True, False, False), (False, True, False), (False, False, True)]
    )


def test_cleaning_audit_reconciles_row_counts(raw):
    assert_rows_equal(
        audit_cleaning(raw), [(8, 43, 4, 44, 3, 1, 0.4, 1.0, 1.0, 1, 0, False, True)]
    )


def test_deduplication_runs_after_imputation_and_compares_unselected_columns(spark):
    rows = [
        make_response(),
        make_response(ai_maturity_score=None),
        make_response(remarks="x "),
        make_response(remarks=None),
    ]
    assert (
        clean_responses(make_responses_df(spark, rows), ["company_size"]).count() == 3
    )


def test_cleaning_does_not_shuffle_unselected_columns(spark, data_root):
    plan = get_executed_plan(
        read_clean(spark, str(data_root / "sf0.001"), ["company_size"])
    )
    (exchange,) = [line for line in plan.splitlines() if "Exchange" in line]
    assert "company_size" in exchange
    assert "company_id" not in exchange


def test_reading_stored_clean_table_prunes_columns(spark, raw, tmp_path, configure):
    Store(spark, tmp_path).replace("clean", clean_responses(raw))
    configure(CLEAN_STORE_SETTING, str(tmp_path))
    clean_df = read_clean(spark, "no raw table here", ["high_adoption"], reused=True)
    assert "ReadSchema: struct<high_adoption:boolean>" in get_executed_plan(clean_df)
    assert clean_df.count() == 4


def test_quality_audit_scans_once_and_cleaning_audit_shuffles_only_fingerprints(
    spark, data_root
):
    def get_final_plan(audit_df):
        audit_df.collect()
        return get_executed_plan(audit_df).partition("== Initial Plan ==")[0]

    raw_df = read_raw(spark, str(data_root / "sf0.001"))
    assert get_final_plan(audit_responses(raw_df)).count("FileScan") == 1
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)",
        get_final_plan(audit_cleaning(raw_df)),
    ) == ["_row"]


def test_capped_view_and_sample_read_stored_clean_table_without_modifying_it(
    spark, raw, tmp_path, configure
):
    store = Store(spark, tmp_path)
    rows = collect_rows(store.replace("clean", clean_responses(raw)))
    folders = store.folders("clean")
    configure(CLEAN_STORE_SETTING, str(tmp_path))
    assert outliers.sensitivity_capped_view(spark, "unused").count() == len(rows)
    assert_rows_equal(summaries.plot_sample(spark, "unused"), rows)
    assert store.folders("clean") == folders


def test_capped_view_raises_if_clean_table_changes_during_run(
    spark, raw, tmp_path, configure, monkeypatch
):
    store = Store(spark, tmp_path)
    capped_view = exploration.capped_view
    store.replace("clean", clean_responses(raw))
    configure(CLEAN_STORE_SETTING, str(tmp_path))
    monkeypatch.setattr(
        exploration,
        "capped_view",
        lambda *args: store.replace("clean", capped_view(*args)),
    )
    with pytest.raises(RuntimeError, match="changed shape"):
        outliers.sensitivity_capped_view(spark, "unused")


def test_zero_employees_is_investment_mismatch_unless_budget_is_zero(spark):
    rows = [
        make_response(response_id=1, ai_investment_per_employee=1001.0),
        make_response(response_id=2, ai_investment_per_employee=1001.01),
        make_response(response_id=3, num_employees=0),
        make_response(response_id=4, num_employees=0, ai_budget_percentage=0.0),
        make_response(response_id=5, num_employees=0, ai_investment_per_employee=None),
    ]
    assert_rows_equal(
        list_investment_mismatches(make_responses_df(spark, rows)),
        [(2, 1, 1001.01, 1000.0), (3, 1, 1000.0, None)],
    )


def test_median_of_integer_column_can_be_fractional(spark):
    df = create_local_df(
        spark, [(1, None), (2, None), (None, None)], "x long, empty double"
    )
    assert_rows_equal(
        fill_missing(df, compute_medians(df, df.columns)),
        [(1.0, None), (2.0, None), (1.5, None)],
    )


def test_group_imputation_falls_back_to_global_median(spark, either_size):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", None),
        ("b", None),
        (None, 9.0),
        (None, math.nan),
    ]
    imputed_df = impute_group_medians(
        create_local_df(spark, rows, "peer string, x double"), ["x"], ["peer"]
    )
    assert_rows_equal(
        imputed_df,
        [
            ("a", 1.0, 0),
            ("a", 2.0, 0),
            ("a", 1.5, 1),
            ("b", 2.0, 1),
            (None, 9.0, 0),
            (None, 2.0, 1),
        ],
    )


def test_duplicate_counts_treat_nulls_as_equal(spark):
    df = create_local_df(
        spark, [(1, None), (1, None), (1, 2), (None, 1)], "a long, b long"
    )
    assert_rows_equal(count_duplicates(df), [(4, 1)])
    assert_rows_equal(count_key_versions(df, "a"), [(1, 3, 2, 1), (None, 1, 1, 0)])


def test_cleaning_all_columns_does_not_shuffle_unique_rows(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    raw_df = make_responses_df(
        spark, [make_response(response_id=i, company_id=i % 3000) for i in range(3005)]
    )
    clean_df = clean_responses(raw_df)
    assert (
        measure_shuffle_bytes(clean_df)
        < measure_shuffle_bytes(raw_df.repartition("response_id")) / 4
    )
    assert_rows_equal(clean_df.select("company_id"), [(i,) for i in range(3000)])


@pytest.mark.parametrize("words", [1, 2**20])
def test_deduplication_is_exact_regardless_of_bitmap_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(duplicates, "BITMAP_WORDS", words)
    values = [0.0, -0.0, math.nan, -math.nan, None, None, 1.5]
    duplicate_rows = [
        (i, x, x, text)
        for i in range(3)
        for x in values
        for text in ("a", "A", "", None)
    ]
    unique_rows = [(i, -0.0, -0.0, None) for i in range(3, 100)]
    df = create_local_df(
        spark,
        [*duplicate_rows, *unique_rows, *[(None,) * 4] * 50],
        "id long, x double, `a.b` float, _hash string",
    )
    deduplicated_df = distinct_rows(df)
    assert deduplicated_df.schema == df.schema
    assert sorted(map(repr, collect_rows(deduplicated_df))) == sorted(
        map(repr, collect_rows(df.distinct()))
    )
