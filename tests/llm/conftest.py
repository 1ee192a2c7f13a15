import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from lifeledger.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from lifeledger.llm.vocabulary import Vocabulary, resolve_tokenizer_path

settings.register_profile("corpus", database=None, deadline=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return a corpus of 1,000 documents with duplicates, junk, boilerplate and fake credentials."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return dict(documents_df.select("doc_id", "text").collect())


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, PACKING_TOKENIZER])
def tokenizer_pair(request) -> tuple[Vocabulary, Tokenizer]:
    """Load each tokenizer family's file as a `Vocabulary` and as a reference `Tokenizer`."""
    path = resolve_tokenizer_path(request.param)
    return Vocabulary.from_file(path), Tokenizer.from_file(path)
