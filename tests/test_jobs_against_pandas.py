"""Compare reports with end-to-end pandas reference implementations or hand-computed expected values."""

import itertools
import math

import pandas as pd
import pyarrow as pa
import pytest

from tallyframe.plans import audits, outliers
from tallyframe.survey.schema import (
    CATEGORIES,
    FLOAT_COLUMNS,
    PROFILE_MEASURES,
    SCORES,
    SKEWED_MEASURES,
)
from tests.support import (
    assert_rows_equal,
    make_response,
    collect_rows,
    run_selected_jobs,
    write_responses,
)

STAGE = "ai_adoption_stage"
MATURITY = "ai_maturity_score"
REVENUE = "annual_revenue_usd_millions"


class PandasReference:
    """Load a dataset's tables and compute each job's expected output in pandas."""

    def __init__(self, folder):
        self.raw, self.later, self.countries, self.industries = (
            pd.read_parquet(folder / f"{name}.parquet")
            for name in (
                "survey_responses",
                "later_extract",
                "country_index",
                "industry_benchmarks",
            )
        )
        self.clean = reference_clean_responses(self.raw)

    def high_adoption_by_size(self):
        return with_position(
            compute_adoption_rates(self.clean, "company_size").sort_values(
                ["mean", "company_size"]
            )
        )

    def high_adoption_by_category(self):
        levels = self.clean.melt(
            "high_adoption", [name for name in CATEGORIES if name != STAGE]
        )
        return compute_adoption_rates(levels, ["variable", "value"])

    def raw_quality_audit(self):
        raw = self.raw
        recomputed = (
            raw[REVENUE] * 1e6 * raw.ai_budget_percentage / 100 / raw.num_employees
        )
        range_measures = raw[["num_employees", REVENUE, "ai_adoption_rate", MATURITY]]
        checks = {
            "rows": {"all": len(raw)},
            "duplicate_rows": {"all": raw.duplicated().sum()},
            "duplicate_ids": {"all": raw.response_id.duplicated().sum()},
            "invalid_rows": {"all": invalid_mask(raw).sum()},
            "investment_mismatches": {
                "all": ((recomputed - raw.ai_investment_per_employee).abs() > 1).sum()
            },
            "missing": raw.isna().sum().loc[lambda null_counts: null_counts > 0],
            "min": range_measures.min(),
            "max": range_measures.max(),
            "stage_rows": raw[STAGE].value_counts(),
        }
        return pd.DataFrame(
            (check, *result)
            for check, results in checks.items()
            for result in results.items()
        )

    def column_structure(self):
        col_types = pd.Series("integer", self.raw.columns)
        col_types[CATEGORIES], col_types[FLOAT_COLUMNS] = "category", "float"
        col_types["submitted_at"], col_types[["respondent_role", "remarks"]] = (
            "timestamp",
            "text",
        )
        stats = {
            "at": range(1, 44),
            "kind": col_types,
            "alike": col_types.map(col_types.value_counts()),
            "n": self.raw.count(),
        }
        return pd.DataFrame(stats).assign(rows=len(self.raw)).reset_index()

    def category_levels(self):
        counts = self.raw[CATEGORIES].melt().groupby(["variable", "value"]).size()
        return pd.concat(
            [counts.groupby("variable").cumcount(), counts], axis=1
        ).reset_index()

    def missing_values(self):
        null_stats = self.raw.isna().agg(["sum", "mean"]).T.query("sum > 0") * [1, 100]
        return with_position(
            null_stats.astype({"sum": int})
            .reset_index()
            .sort_values(["sum", "index"], ascending=[False, True])
        )

    def range_comparison(self):
        columns = ["num_employees", REVENUE, "ai_adoption_rate"]
        ranges = [df[columns].agg(["min", "max"]) for df in (self.raw, self.clean)]
        return pd.concat(ranges, ignore_index=True).T.reset_index()

    def quality_by_source(self):
        raw = self.raw
        duplicate_masks = [
            raw.duplicated(),
            raw.drop(columns="response_id").duplicated(),
        ]
        flags = pd.concat(
            [
                raw.response_id.notna(),
                invalid_mask(raw),
                *duplicate_masks,
                raw[SCORES].isna().any(axis=1),
            ],
            axis=1,
        )
        return (
            flags.groupby([raw.survey_source, raw.data_collection_method], dropna=False)
            .sum()
            .reset_index()
        )

    def extract_drift(self):
        old = self.raw[FLOAT_COLUMNS]
        new = self.later[FLOAT_COLUMNS]
        old_sem_sq = old.sem() ** 2
        new_sem_sq = new.sem() ** 2
        t = (new.mean() - old.mean()) / (old_sem_sq + new_sem_sq) ** 0.5
        dof = (old_sem_sq + new_sem_sq) ** 2 / (
            old_sem_sq**2 / (old.count() - 1) + new_sem_sq**2 / (new.count() - 1)
        )
        null_percentages = [100 * df.isna().mean() for df in (old, new)]
        return pd.concat(
            [*null_percentages, old.mean(), new.mean(), t, dof], axis=1
        ).reset_index()

    def extract_replace_load(self):
        stored = pd.concat(
            [
                self.later.assign(table="raw"),
                reference_clean_responses(self.later).assign(table="clean"),
            ]
        )
        quarters = stored.groupby(["table", "survey_year", "quarter"], dropna=False)
        return (
            quarters[MATURITY]
            .agg(["size", "mean"])
            .reset_index()
            .astype({"survey_year": "Int64"})
        )

    def adoption_cube(self):
        grouping_bits = {"region": 4, "industry": 2, "company_size": 1}
        subsets = (
            dims
            for size in range(4)
            for dims in itertools.combinations(grouping_bits, size)
        )
        expanded = [
            self.clean.assign(
                summed=sum(map(grouping_bits.get, dims)), **dict.fromkeys(dims)
            )
            for dims in subsets
        ]
        groups = pd.concat(expanded).groupby(["summed", *grouping_bits], dropna=False)
        return pd.concat(
            [groups.size(), groups[["high_adoption", MATURITY]].mean()], axis=1
        ).reset_index()

    def peer_group_summary(self):
        long_df = self.clean.melt(["industry", "company_size"], SKEWED_MEASURES)
        summary = long_df.groupby(
            ["industry", "company_size", "variable"]
        ).value.describe()
        return summary.astype({"count": int}).reset_index()

    def quarterly_adoption_trend(self):
        valid_df = self.clean[self.clean.quarter.isin(["Q1", "Q2", "Q3", "Q4"])].astype(
            {"survey_year": "Int64"}
        )
        groups = valid_df.groupby(["industry", "survey_year", "quarter"])
        stats = [
            groups.size(),
            groups.company_id.nunique(),
            groups[["high_adoption", MATURITY]].mean(),
        ]
        trend = pd.concat(stats, axis=1).reset_index()
        periods = list(
            zip(
                trend.industry, 4 * trend.survey_year + trend.quarter.str[1].astype(int)
            )
        )
        rate_by_period = dict(zip(periods, trend.high_adoption))
        return trend.assign(
            previous=[
                rate_by_period.get((industry, period - 1))
                for industry, period in periods
            ]
        )

    def lookup_coverage(self):
        rows = []
        for key, lookup in (("country", self.countries), ("industry", self.industries)):
            counts = self.raw[key].value_counts()
            for value in set(counts.index) ^ set(lookup[key]):
                rows.append(
                    (
                        key,
                        value,
                        "not_in_lookup" if value in counts else "no_responses",
                        counts.get(value, 0),
                    )
                )
        return pd.DataFrame(rows)

    def industry_benchmark_comparison(self):
        measures = ["ai_adoption_rate", MATURITY, "productivity_change_percent"]
        benchmarks = self.industries.set_axis(["industry", *measures], axis=1).melt(
            "industry", value_name="benchmark"
        )
        long_df = self.clean.melt("industry", measures).merge(benchmarks, how="left")
        diff = long_df.value - long_df.benchmark
        long_df["above"] = (diff > 0).astype(float).where(diff.notna())
        groups = long_df.groupby(["industry", "variable"])
        return pd.concat(
            [groups.value.count().rename("n"), groups.mean()], axis=1
        ).reset_index()

    def stream_adoption_by_size(self):
        deduped_df = (
            self.raw[~invalid_mask(self.raw)]
            .drop(columns="response_id")
            .drop_duplicates()
        )
        return compute_adoption_rates(
            with_high_adoption_flag(deduped_df),
            ["survey_year", "quarter", "company_size"],
        ).astype({"survey_year": int})

    def stream_stage_statistics(self):
        long_df = self.raw[~invalid_mask(self.raw)].melt(STAGE, PROFILE_MEASURES)
        return (
            long_df.groupby([STAGE, "variable"])
            .value.agg(["count", "mean", "std", "min", "max"])
            .reset_index()
        )

    def missing_value_patterns(self):
        counts = (
            self.raw.isna()
            .apply(lambda null_mask: tuple(null_mask.index[null_mask]), axis=1)
            .value_counts()
        )
        return pd.DataFrame(
            (",".join(columns), len(columns), n, n / len(self.raw))
            for columns, n in counts.items()
        )

    def conflicting_fields(self):
        return (
            (self.raw.groupby("response_id").nunique(dropna=False) > 1)
            .sum()
            .reset_index()
        )


def invalid_mask(df):
    return (
        (df.years_using_ai > df.company_age)
        | (df.num_employees <= 0)
        | (df[REVENUE] <= 0)
    )


def with_high_adoption_flag(df):
    return df.assign(high_adoption=df[STAGE].isin(["partial", "full"]))


def reference_clean_responses(raw):
    valid_df = raw[~invalid_mask(raw)]
    return with_high_adoption_flag(
        valid_df.fillna(valid_df[SCORES].median())
        .drop(columns="response_id")
        .drop_duplicates()
    )


def compute_adoption_rates(df, keys):
    return df.groupby(keys).high_adoption.agg(["size", "sum", "mean"]).reset_index()


def with_position(df):
    return df.assign(position=range(1, len(df) + 1))


@pytest.fixture(scope="module")
def tables(data_root):
    return PandasReference(data_root / "sf0.001")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root):
    return run_selected_jobs(request, spark, data_root / "sf0.001")


@pytest.mark.parametrize(
    "job", [name for name in vars(PandasReference) if not name.startswith("_")]
)
def test_job_matches_pandas_reference(outcomes, tables, job):
    expected = pa.Table.from_pandas(
        getattr(tables, job)().rename(columns=str), preserve_index=False
    )
    actual, _ = outcomes[job].result()
    # pandas does not provide p-values, so they are tested separately against closed forms.
    compared_columns = [
        name for name in actual.column_names if name not in ("p_value", "shifted")
    ]
    assert_rows_equal(actual.select(compared_columns), collect_rows(expected))


@pytest.fixture
def run_on(spark, tmp_path):
    def run_job(job, rows, later_rows=()):
        write_responses(tmp_path / "survey_responses.parquet", rows)
        write_responses(tmp_path / "later_extract.parquet", list(later_rows))
        return job(spark, str(tmp_path))

    return run_job


def test_stray_levels_reports_case_space_and_unicode_variants(run_on):
    sizes = ["small"] * 3 + ["Small", " small ", "small\t", "smäll", "smäll", "smäll"]
    actual = run_on(
        audits.stray_levels, [make_response(company_size=size) for size in sizes]
    ).drop("column_name")
    assert_rows_equal(
        actual,
        [
            ("Small", 1, "small", 3),
            (" small ", 1, "small", 3),
            ("smäll", 1, "smäll", 2),
        ],
    )


def test_category_drift_matches_hand_computed_chi_square(run_on):
    old, new = (
        [make_response(region=region) for region in regions]
        for regions in ("aaabbc", "abbccc")
    )
    actual = run_on(audits.category_drift, old, new).where("column_name = 'region'")
    assert_rows_equal(actual.select("chi2", "dof", "p_value"), [(2.0, 2, math.exp(-1))])


def test_box_outlier_points_counts_low_and_high_outliers(run_on):
    amounts = [-50.0, *map(float, range(10, 20)), 99.0, 99.0]
    rows = [
        make_response(company_id=i, ai_investment_per_employee=amount)
        for i, amount in enumerate(amounts)
    ]
    assert_rows_equal(
        run_on(outliers.box_outlier_points, rows).drop("measure"),
        [(-50.0, "low", 1), (99.0, "high", 2)],
    )


def test_removed_responses_reports_duplicate_and_invalid_rows(run_on):
    rows = [make_response(response_id=i) for i in (3, 3, 3, 8)]
    rows += [
        make_response(response_id=4, num_employees=0),
        make_response(response_id=5, remarks="different"),
    ]
    expected = [(3, "repeat", 3, 2), (8, "repeat", 3, 1), (4, "invalid", None, 1)]
    assert_rows_equal(run_on(audits.removed_responses, rows), expected)
