"""Predefined reports on a corpus directory with the tables `documents`, `labels` and `embeddings`.

Each report takes `(spark, data_dir)`, applies one operator to a whole table, and summarizes large
outputs as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.llm.bpe import TOKEN_DTYPE, decode, encode
from lifeledger.llm.exact_dedup import exact_copy_groups
from lifeledger.llm.expressions import total
from lifeledger.llm.hash_forest import find_nearest_neighbours
from lifeledger.llm.language_id import fit_language_model
from lifeledger.llm.line_dedup import drop_template_lines
from lifeledger.llm.near_dedup import find_near_duplicate_groups
from lifeledger.llm.packing import pack_sequences
from lifeledger.llm.passage_dedup import remove_repeated_passages
from lifeledger.llm.quality import fit_quality_model
from lifeledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from lifeledger.llm.vocabulary import Vocabulary, resolve_tokenizer_path

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with pattern match counts and a digest.

    Each pattern span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(documents, whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and checksum of each document piece in the training sequences."""
    return build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with the labels of one of five folds held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is retained."""
    groups = exact_copy_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of passages of 50 bytes or more found in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    span_lengths = F.transform(
        "removed_spans", lambda span: span["end"] - span["start"]
    )
    removed_bytes = total(span_lengths).cast("long")
    return remove_repeated_passages(documents, min_bytes=50).select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(documents, vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = fit_language_model(documents.filter(~held_out))
    return model.predict(documents.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without recurring template lines, and the number removed."""
    return drop_template_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with `token_ids` and a checksum."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encoded_df = encode(documents.select("doc_id", "text"), vocabulary)
    sequences = pack_sequences(encoded_df, SEQUENCE_TOKENS, SEPARATOR_ID)
    bytes_per_token = TOKEN_DTYPE.itemsize
    piece_token_ids = F.substr(
        "token_ids",
        bytes_per_token * F.col("offset") + 1,
        bytes_per_token * F.col("length"),
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_token_ids.alias("token_ids"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
