import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """The folder with the public vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with a column that no operator expects."""

    def make(*texts: str | None, langs: list[str | None] | None = None):
        rows = [(i, text, langs[i] if langs else None, "x", 1.5) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, row double")

    return make


# Odd texts that every operator must survive.  All are made up for the tests.
ODD = [None, "", " \n\t ", "a", "Ünïcödé 中文 \U0001f600", "<|endoftext|> x", "word " * 30_000, "x" * 100_000, "a  b\x1c \xa0c"]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(*ODD, *ODD)
