import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lifeledger.llm import shards as sharding
from lifeledger.llm.arrays import hash_integers
from lifeledger.llm.line_dedup import TemplateRules, drop_template_lines
from lifeledger.llm.passage_dedup import remove_repeated_passages
from lifeledger.llm.shards import Shards, Tally
from lifeledger.llm.texts import ROW_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SENTENCE,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.samples import settings

ROWS, SHARDS = 2000, 40
SKEWED_ROWS = [(7, SENTENCE)] * 300 + [(None, None)] * 300

parametrize_operators = pytest.mark.parametrize(
    "operator",
    [
        partial(drop_template_lines, rules=TemplateRules(min_documents=3)),
        remove_repeated_passages,
    ],
    ids=["lines", "passages"],
)


def make_forty_shards(spark) -> Shards:
    empty_texts_df = documents(spark, [(doc_id, "") for doc_id in range(ROWS)])
    return Shards(empty_texts_df, ROWS * ROW_BYTES // SHARDS)


def count_shards_per_task(shards: Shards) -> list[int]:
    def get_shard_id(shard: pa.Table) -> pa.Table:
        return shard.select(["shard"])[:1]

    partition_ids_df = shards.apply(get_shard_id, "shard int").select(
        F.spark_partition_id()
    )
    return list(Counter(partition_ids_df.collect()).values())


def test_shards_are_evenly_distributed_across_tasks(spark):
    assert count_shards_per_task(make_forty_shards(spark)) == [10] * 4


def test_task_count_exceeds_shuffle_partitions_to_limit_task_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_TASK_BYTES", ROWS * ROW_BYTES // 20)
    assert count_shards_per_task(make_forty_shards(spark)) == [2] * 20


@pytest.mark.parametrize("most_partners", [4, 7, SHARDS])
def test_hot_key_is_aggregated_with_bounded_fan_in(spark, monkeypatch, most_partners):
    def build_tally(shard: pa.Table) -> Tally:
        """Emit three keys per document: one shared by all, one shared by a pair, and one unique."""
        ids = shard["doc_id"].to_numpy()
        keys = hash_integers(
            np.concatenate([np.full(len(ids), -1), ids // 2, ROWS + ids])
        )
        return Tally(keys, np.ones(len(keys), np.int64), np.tile(ids, 3))

    def look_up_totals(shard: pa.Table, blocks: pa.Table) -> pa.Table:
        local_tally = build_tally(shard)
        _, counts, labels = Tally.from_blocks(blocks).look_up(local_tally.keys)
        return pa.table(
            {"doc_id": local_tally.labels, "holders": counts, "first": labels}
        )

    def repartition_spy(df, partition_col):
        if partition_col == "keeper":
            block_counts.append(
                df.groupBy(partition_col).count().agg(F.max("count")).first()[0]
            )
        return Shards.dealt(shards, df, partition_col)

    shards = make_forty_shards(spark)
    block_counts = []
    monkeypatch.setattr(sharding, "_MOST_PARTNERS", most_partners)
    monkeypatch.setattr(shards, "dealt", repartition_spy)
    totals_df = shards.apply(
        look_up_totals,
        "doc_id long, holders long, first long",
        shards.tally(build_tally, 2),
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (doc_id, *total)
        for doc_id in range(ROWS)
        for total in ((0, 0), (2, doc_id // 2 * 2), (ROWS, 0))
    ]
    assert max(block_counts) <= most_partners


@parametrize_operators
def test_result_is_independent_of_aggregation_depth(spark, monkeypatch, operator):
    rng = random.Random(0)
    rows = [(doc_id, f"{random_text(rng, 20)}\n{SENTENCE}") for doc_id in range(60)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    single_step_rows = sorted(map(repr, operator(docs_df, shard_bytes=2000).collect()))
    monkeypatch.setattr(sharding, "_MOST_PARTNERS", 4)
    assert (
        sorted(map(repr, operator(docs_df, shard_bytes=2000).collect()))
        == single_step_rows
    )


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    docs_df = documents(
        spark, [(doc_id, "") for doc_id in range(100, 400)] + SKEWED_ROWS
    )
    sizes_df = Shards(docs_df, 2000).apply(
        lambda shard: pa.table({"rows": [len(shard)]}), "rows long"
    )
    max_rows, total_rows = sizes_df.agg(F.max("rows"), F.sum("rows")).first()
    assert max_rows < 40 and total_rows == 302


@parametrize_operators
@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_skew_handling_preserves_per_row_results_and_columns(
    spark, operator, broadcast_limit
):
    rows = [
        (*row, {"number": index})
        for index, row in enumerate(EDGE_CASE_ROWS + SKEWED_ROWS)
    ]
    rows.append((3, SENTENCE, None))
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags map<string, int>"
    )
    docs_df = with_clashing_columns(docs_df.coalesce(2))
    expected = sorted(map(repr, operator(docs_df).collect()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            sorted(map(repr, operator(docs_df, shard_bytes=2000).collect())) == expected
        )
