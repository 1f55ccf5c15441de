import os
import random

import pytest

from tallyframe.llm.jobs import deduplicated_lines
from tallyframe.llm.line_dedup import remove_repeated_lines
from tallyframe.llm.suffix_array import build_suffix_array
from tallyframe.runtime import create_local_df
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text


def reference_deduplicate_lines(rows, min_lines, long_line_chars):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.encode().split()
        ]
        removed = set()
        for start, line_no in enumerate(non_blank):
            for length in {
                min_lines,
                1 if len(lines[line_no]) >= long_line_chars else min_lines,
            }:
                window = tuple(lines[i] for i in non_blank[start : start + length])
                if len(window) == length:
                    removed.update(
                        non_blank[start : start + length] if window in seen else ()
                    )
                    seen.add(window)
        for line_no, next_line_no in zip(non_blank, non_blank[1:]):
            removed.update(
                range(line_no, next_line_no)
                if {line_no, next_line_no} <= removed
                else ()
            )
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            0 if text is None else len(lines),
            len(removed),
        )
    return [results[row] for row in rows]


def test_suffix_array_order_and_lcp_match_reference(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    sequences = [rng.choices([-5, 3, 8], k=rng.randint(1, 12)) for _ in range(12)]
    sequences += [[3] * 16, [3] * 11 + [8], [3, 8] * 7, [3, 8] * 7, [-5]]
    expected = sorted(
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    lcp = [
        0,
        *(
            len(os.path.commonprefix([prev[0], curr[0]]))
            for prev, curr in zip(expected, expected[1:])
        ),
    ]

    result_df = build_suffix_array(
        create_local_df(
            spark, enumerate(sequences), "sequence long, symbols array<long>"
        )
    )
    assert [
        tuple(row)
        for row in result_df.select("index", "sequence", "offset", "lcp")
        .orderBy("index")
        .collect()
    ] == [
        (index, seq_id, offset, lcp[index])
        for index, (_, seq_id, offset) in enumerate(expected)
    ]


@pytest.mark.parametrize("single_lines", [True, False])
def test_deduplication_matches_sequential_reference(
    spark, configure, either_size, single_lines
):
    configure(
        "spark.sql.adaptive.coalescePartitions.enabled", str(either_size == "small")
    )
    min_lines = 1 if single_lines else 2 if either_size == "small" else 3
    rng = random.Random(2)
    line_pool = [
        "a",
        "b",
        "c",
        "d",
        "e",
        "f",
        "",
        " ",
        generate_text(1, 60),
        generate_text(2, 60),
    ]
    rows = [
        (i, "\n".join(rng.choices([*line_pool, f"only {i}"], k=rng.randint(1, 8))))
        for i in range(60)
    ]
    rows += [(100 + i, rows[7][1]) for i in range(30)] + [
        (-1, "z\n" * 7),
        *make_edge_case_rows(200),
    ]

    actual = (
        remove_repeated_lines(documents(spark, rows), min_lines).drop("spans").collect()
    )
    assert sort_rows(actual) == sort_rows(
        reference_deduplicate_lines(rows, min_lines, 100)
    )


def test_keeps_first_occurrence_and_min_lines_preserves_isolated_short_lines(spark):
    rows = [(2, "intro\nmenu\n\nlogin\nend\nthanks"), (1, "thanks\nnews\nmenu\nlogin")]
    actual = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert (actual[1].text, actual[1].spans) == (rows[1][1], [])
    assert (actual[2].text, actual[2].spans) == ("intro\nend", [(1, 4), (5, 6)])

    actual = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows), min_lines=2).collect()
    }
    assert (actual[1].text, actual[1].spans) == (rows[1][1], [])
    assert (actual[2].text, actual[2].spans) == ("intro\nend\nthanks", [(1, 4)])


def test_keeps_short_boilerplate_line_only_in_first_document(
    spark, tmp_path, either_size
):
    unique_texts = {i: f"opening {i}\nending {i}" for i in range(90)}
    boilerplate_texts = {
        i: f"opening {i}\nShare this page\nending {i}" for i in range(0, 90, 3)
    }
    documents(spark, (unique_texts | boilerplate_texts).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = deduplicated_lines(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in actual} == unique_texts | {
        0: boilerplate_texts[0]
    }
    assert {row.doc_id: row.spans for row in actual if row.n_removed} == {
        i: [(1, 2)] for i in boilerplate_texts if i
    }


def test_deduplicates_single_line_documents_and_lines_within_a_document(spark):
    rows = [(i, "Not found") for i in range(20)] + [(20, "ok\nfirst\nok\nsecond\nok")]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert actual == {0: "Not found", 20: "ok\nfirst\nsecond"} | dict.fromkeys(
        range(1, 20), ""
    )


def test_handles_empty_input_and_rejects_invalid_min_lines(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_lines(documents(spark, []), min_lines=0)
