"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Every stage except
the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.llm.line_dedup import strip_template_lines
from lifeledger.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from lifeledger.llm.quality import fit_quality_model
from lifeledger.llm.queries import MIN_QUALITY, read_corpus_table, build_training_pieces
from lifeledger.llm.secret_scan import redact_secrets
from lifeledger.workspace import materialize

NEAR_DEDUP_PARAMS = {"shingle_words": 5, "threshold": 0.8}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a classifier trained on the `labels` table."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.keep(docs, MIN_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that contain only boilerplate.

    Lines are not removed just because a near-duplicate shares them with its original; otherwise
    the next stage could no longer detect the duplicate.
    """
    groups = find_near_duplicate_groups(docs, **NEAR_DEDUP_PARAMS)
    duplicates = groups.filter(~F.col("kept")).select(
        "doc_id", F.col("component_id").alias("original")
    )
    return _refresh_n_chars(strip_template_lines(docs, copies=duplicates))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group and all texts without words."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped, and null texts stay null."""
    return _refresh_n_chars(redact_secrets(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and training sequence position."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current `text`."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
