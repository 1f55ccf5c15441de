"""Test the built-in jobs on the sample tables against pure Python reference implementations or held-out labels."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tallyframe.llm import jobs
from tallyframe.llm.__main__ import main
from tallyframe.llm.near_duplicates import SimilarityRule
from tallyframe.sources.store import Store
from tests.llm.corpus import ascii_lower, sort_rows
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_line_dedup import reference_deduplicate_lines
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_quality_rules import reference_quality_counts
from tests.support import recorded_plans

NATIVE_JOBS = (
    jobs.deduplicated_lines,
    jobs.quality_rule_verdicts,
    jobs.url_verdicts,
    jobs.shard_placement,
)


@pytest.fixture(scope="module")
def table(data_root):
    def read_rows(name, *columns):
        arrow_table = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_rows


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


def run(spark, data_root, selected_jobs):
    with recorded_plans(spark) as plans, ThreadPoolExecutor(len(selected_jobs)) as pool:
        results = list(
            pool.map(
                lambda job: job(spark, str(data_root / "sf0.001")).collect(),
                selected_jobs,
            )
        )
    return dict(zip(selected_jobs, results)) | {"plans": "\n".join(plans)}


@pytest.fixture(scope="module")
def native(spark, data_root):
    return run(spark, data_root, NATIVE_JOBS)


@pytest.fixture(scope="module")
def others(spark, data_root):
    return run(spark, data_root, [job for job in jobs.JOBS if job not in NATIVE_JOBS])


def test_jobs_avoid_cross_joins_and_native_jobs_avoid_python_udfs(native, others):
    assert not [
        node
        for node in ("Cartesian", "NestedLoop")
        if node in native["plans"] + others["plans"]
    ]
    assert not [
        node for node in ("Python", "Pandas", "Arrow") if node in native["plans"]
    ]


def test_source_mix(others, texts):
    actual = others[jobs.source_mix]
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(ascii_lower(text).split()) for doc_id, text in texts
    }
    for row in actual:
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in actual)
    )
    assert all(
        abs(n_words - target) < 128 for (_, target), n_words in sampled_words.items()
    )


def test_quality_filters_agree_with_labels(native, others, table):
    labels = table("labels", "doc_id", "quality", "toxic")
    kept_by_model = {row.doc_id: row.kept for row in others[jobs.quality_grades]}
    assert (
        mean(
            kept_by_model[doc_id] == (quality and not toxic)
            for doc_id, quality, toxic in labels
        )
        > 0.9
    )
    kept_by_rules = {row.doc_id: row.kept for row in native[jobs.quality_rule_verdicts]}
    assert mean(kept_by_rules[doc_id] == quality for doc_id, quality, _ in labels) > 0.9


def test_target_likeness(others, texts):
    assert {
        row.doc_id for row in others[jobs.target_likeness] if row.score is not None
    } == set(dict(texts))


def test_deduplicated_lines(native, texts):
    assert sort_rows(row[:4] for row in native[jobs.deduplicated_lines]) == sort_rows(
        reference_deduplicate_lines(texts, 1, 100)
    )


def test_quality_rule_verdicts(native, texts):
    assert sort_rows(
        row[:7] for row in native[jobs.quality_rule_verdicts]
    ) == sort_rows(reference_quality_counts(*r) for r in texts)


def test_url_verdicts(native, table):
    urls = dict(table("pages", "page_id", "url"))
    actual = native[jobs.url_verdicts]
    assert sorted(row.page_id for row in actual) == sorted(urls)
    assert all(
        f"://{row.host}{row.path}".lower() in urls[row.page_id].lower()
        for row in actual
    )
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_shard_placement(native, texts):
    actual = native[jobs.shard_placement]
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_benchmark_contamination(others, texts, table):
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in reference_contamination(
            texts, table("benchmark", "item_id", "text")
        )
    ]
    assert sort_rows(
        row[:6] for row in others[jobs.benchmark_contamination]
    ) == sort_rows(expected)


def test_predicted_languages(others, table):
    languages = dict(table("documents", "doc_id", "lang"))
    predictions = others[jobs.predicted_languages]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        mean(
            row.lang_pred == languages[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.95
    )


def test_near_duplicate_groups(others, texts):
    assert sort_rows(others[jobs.near_duplicate_groups]) == sort_rows(
        reference_duplicate_groups(texts, SimilarityRule(2))
    )


def test_cli_writes_job_output(spark, data_root, tmp_path, texts):
    main(
        [
            "shard_placement",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert Store(spark, tmp_path).read("shard_placement").count() == len(texts)
