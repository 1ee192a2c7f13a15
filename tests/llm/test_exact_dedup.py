from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lifeledger.llm import queries, queries_sql
from lifeledger.llm.exact_dedup import (
    drop_exact_copies,
    exact_copy_groups,
    heavy_hitters,
    text_digest,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpus

LONG_TEXT = "word " * 500_000
ROWS = [
    *(
        (doc_id, "Hot text" if doc_id % 3 else f"cold {doc_id // 6}")
        for doc_id in range(300)
    ),
    *[
        (400, "é"),
        (401, "É"),
        (402, "Aé"),
        (403, "aé"),
        (404, LONG_TEXT + "a"),
        (405, LONG_TEXT + "b"),
    ],
    *corpus.EDGE_CASE_ROWS,
]


def group_by_text(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by normalized text, with the row to keep last in each group."""
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups.setdefault((row[1] or "").encode().lower(), []).append(row)
    return list(groups.values())


@pytest.mark.parametrize("counters", [1, 10, 10_000])
def test_groups_are_independent_of_heavy_hitter_count(spark, counters):
    expected = Counter(
        (doc_id, group[-1][0], len(group), position == len(group))
        for group in group_by_text(ROWS)
        for position, (doc_id, _) in enumerate(group, 1)
    )
    report_df = exact_copy_groups(
        corpus.with_clashing_columns(corpus.documents(spark, ROWS)), counters
    )
    assert (
        corpus.count_rows(report_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = corpus.documents(spark, ROWS).select(
        text_digest("text"), F.col("doc_id").alias("entry")
    )
    assert corpus.count_rows(heavy_hitters(digests_df, 10), "winner", "group_size") == {
        (299, 200): 1
    }


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    df = corpus.with_clashing_columns(corpus.documents(spark, ROWS))
    deduped_df = drop_exact_copies(df, counters=10)
    assert deduped_df.columns == df.columns and corpus.preserves_clashing_columns(
        deduped_df
    )
    expected = Counter(group[-1] for group in group_by_text(ROWS))
    assert corpus.count_rows(deduped_df, "doc_id", "text") == expected


@pytest.mark.parametrize("operator", [exact_copy_groups, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus.documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, corpus_dir):
    report = queries.exact_duplicates(spark, corpus_dir).toArrow()
    assert_same_rows(report, run_sql(queries_sql.EXACT_DUPLICATES, Path(corpus_dir)))
