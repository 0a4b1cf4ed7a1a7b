import pickle

import pytest
from pyspark import SparkContext
from tokenizers import Tokenizer

from tenorlake.llm.tokens import resolve_tokenizer_path


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch) -> None:
    """Assert that broadcasts reference no tenorlake classes, as executors may lack the package."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc: SparkContext, value: object):
        assert b"tenorlake." not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
