from collections import Counter

import pytest

import corpus_pipeline
from tallyframe.runtime import create_local_df, materialize_to_parquet
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(5000, 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (i, int(i < 100 or i >= 140), int(i >= 140)) for i in range(0, 180, 2)
    ] + [(1, None, None)]
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    clean = [(i, generate_text(i, 200), "en", "ab"[i % 2]) for i in range(100)]
    # Synthetic test data: deliberately corrupted and toxic texts.
    corrupted = [
        (i, generate_text(i, 200).replace(" ", "### "), "en", "a")
        for i in range(100, 140)
    ]
    toxic = [
        (i, f"{generate_text(i, 200)} grumbleguts", "en", "b") for i in range(140, 180)
    ]
    duplicates = [
        (200, clean[0][1], "en", "a"),
        (201, clean[1][1] + " more", None, None),
    ]
    contaminated = (202, f"{generate_text(202, 170)} {BENCHMARK_ITEM}", "en", "a")
    docs = documents(
        spark,
        [
            *clean,
            *corrupted,
            *toxic,
            *duplicates,
            contaminated,
            *make_edge_case_rows(300),
        ],
    )

    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(raw - filtered) - {303, 304, 305} == {
        *range(100, 180),
        300,
        301,
        302,
        None,
    }
    assert filtered - deduplicated == Counter([200, 201, 307])
    assert deduplicated - decontaminated == Counter([202])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) <= 3
    assert sum(mixed[i] for i in range(1, 100, 2)) == pytest.approx(
        2 * sum(mixed[i] for i in range(0, 100, 2)), abs=3
    )
    assert sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


def test_empty_input_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
