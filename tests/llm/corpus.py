"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE = "The quick brown fox jumps over the lazy dog while the band plays on and on."

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n"),
    (903, "one"),
    (904, "ÉTÉ naïve İstanbul 日本語 \U0001f600\x00 end"),
    (905, SENTENCE),
    (905, SENTENCE),
    (906, "two texts under one id"),
    (906, "one id over a pair of texts"),
    (-7, SENTENCE.upper()),
    (None, SENTENCE),
    (None, None),
]

# Names that the operators use for intermediate or output columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "shard row_key others digest winner entry document place key bucket node salt count token "
    "sketch turn kept score group_size n_lines start length offset rank width block a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(df: DataFrame, *overwritten: str) -> bool:
    """Check that the clashing columns are unchanged, except those `overwritten` by the output."""
    names = [f"`{name}`" for name in CLASHING_COLUMNS if name not in overwritten]
    return {value for row in df.select(*names).collect() for value in row} == {"own"}


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def words(
    rng: random.Random, num_words: int, letters: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by random ones."""
    tokens = text.split()
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
