"""Pipeline tests on a corpus seeded with known cases. All texts and credentials are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lifeledger.llm.bpe import TOKEN_DTYPE
from lifeledger.llm.queries import PACKING_TOKENIZER, read_corpus_table
from lifeledger.llm.vocabulary import resolve_tokenizer_path
from lifeledger.workspace import materialize
from tests.llm import corpus
from tests.samples import collect_sorted_rows
from tests.test_lost_tasks import inject_task_failures


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = corpus.documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus.with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def with_task_retries(docs_df):
    return inject_task_failures(docs_df.select(F.struct("*").alias("row"))).select(
        "row.*"
    )


def test_each_stage_produces_expected_output_with_task_retries(spark, tmp_path):
    rng = random.Random(10)
    clean = {doc_id: corpus.random_text(rng, 150) for doc_id in range(40)}
    low_quality = {
        doc_id: " ### ".join(corpus.words(rng, 150)) for doc_id in range(100, 130)
    }
    duplicates = {200: clean[1], 201: corpus.replace_random_words(rng, clean[2], 1)}
    texts = clean | low_quality | duplicates | {3: f"{clean[3]} password=hunter22"}
    texts |= {
        doc_id: f"Page {doc_id} of 40\n{clean[doc_id]}" for doc_id in range(20, 40)
    }
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | low_quality if doc_id % 4
    ]
    data_dir = write_corpus(spark, tmp_path, list(texts.items()), labels)

    expected = [
        {doc_id: text for doc_id, text in texts.items() if doc_id not in low_quality}
    ]
    expected.append(expected[-1] | {doc_id: clean[doc_id] for doc_id in range(21, 40)})
    expected.append({doc_id: expected[-1][doc_id] for doc_id in clean})
    expected.append(expected[-1] | {3: f"{clean[3]} password=[SECRET]"})
    docs_df = source_df = read_corpus_table(spark, data_dir, "documents")
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, with_task_retries(docs_df), data_dir), name)
        assert docs_df.dtypes == source_df.dtypes and corpus.preserves_clashing_columns(
            docs_df
        )
        rows = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
        assert rows == sorted(
            (doc_id, text, len(text)) for doc_id, text in remaining.items()
        ), name

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.pack_documents(
            spark, with_task_retries(docs_df), data_dir
        ).collect()
    ):
        ids[piece.doc_id] += np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist()
    assert ids == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected[-1].items()
    }


def test_near_duplicates_lose_only_boilerplate_before_being_dropped(spark):
    rng = random.Random(11)
    boilerplate, shared_line, first_body, last_body = (
        corpus.random_text(rng, 12) for _ in range(4)
    )
    expected = {0: f"{boilerplate}\n{first_body}", 900: f"{last_body}\n{shared_line}"}
    for original_id, cluster_size in ((100, 2), (200, 12)):
        lines = [corpus.random_text(rng, 30) for _ in range(12)]
        expected[original_id] = "\n".join(lines)
        for n in range(1, cluster_size):
            edited_line = corpus.replace_random_words(rng, lines[n], 1)
            expected[original_id + n] = expected[original_id].replace(
                lines[n], edited_line
            )
    # A line shared with a later document must remain there after the near-duplicate is dropped.
    expected[101] += f"\n{shared_line}"
    texts = {n: f"{boilerplate}\n{text}" if n else text for n, text in expected.items()}

    docs_df = corpus.documents(spark, texts.items())
    cleaned_df = materialize(
        corpus_pipeline.drop_boilerplate(spark, docs_df, "unused"), "cleaned"
    )
    assert dict(cleaned_df.collect()) == expected
    deduplicated_df = corpus_pipeline.drop_near_copies(spark, cleaned_df, "unused")
    assert dict(deduplicated_df.collect()) == {
        n: expected[n] for n in (0, 100, 200, 900)
    }


@pytest.mark.parametrize(
    "rows, ids", [([], []), (corpus.EDGE_CASE_ROWS, [-7, 903, 904, 906, 906, None])]
)
def test_handles_edge_case_and_empty_corpora_without_labels(spark, tmp_path, rows, ids):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert collect_sorted_rows(pieces_df, "doc_id") == [(doc_id,) for doc_id in ids]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, stage):
    docs_df = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )
    num_dropped = 2 if stage is corpus_pipeline.drop_near_copies else 0
    assert (
        len(stage(spark, docs_df, "unused").collect())
        == len(corpus.EDGE_CASE_ROWS) - num_dropped
    )
