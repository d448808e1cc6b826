"""Token counts under a byte-level BPE vocabulary, without encoding most of the text.

Many words are one token.  Before any text is read, the vocabulary is run through the tokenizer
once, which proves the strings that encode alone as a single token.  Texts are cut into
pre-tokens; those that are proven strings count as one, and only the rest is merged by the
tokenizer, whose results a worker remembers in a bounded table.

Defined cases: a null text counts as empty and has 0 tokens.  Strings of special tokens inside a
text are handled as the tokenizer does by default.  Equal rows get equal results.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents

# Parts of a text whose ends are always ends of pre-tokens: words of Latin letters before an ASCII
# character, other text up to white space, and white space.  U+001C to U+001F count as text.
TEXT, BLANK = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
PARTS = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\x00-\x7f])| ?{TEXT}+|{BLANK}+(?!{TEXT})|{BLANK}+")

# A worker remembers the results of so many parts, and only of parts up to this length.
REMEMBERED, MEMORABLE = 1 << 18, 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class PartEncoder(dict[str, bytes]):
    """Encodes texts part by part; holds the ids of short parts that it has met, up to a bound.

    When it is full it starts anew, but looks into what it held before, so frequent parts stay.
    """

    older: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """Parts whose tokens, in order, are the text's tokens."""
        return PARTS.findall(text)

    def encode_part(self, part: str) -> list[int]:
        raise NotImplementedError

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part) or id_bytes(self.encode_part(part))
        if len(part) <= MEMORABLE:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.cut(text))) if text else b""


class LibraryEncoder(PartEncoder):
    """The byte-level BPE of a ``tokenizers`` definition.

    The tokenizer's split pattern never joins characters across the end of a part.  A text that
    holds a special token stays in one part.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition).get("added_tokens", [])]

    def cut(self, text: str) -> list[str]:
        return [text] if any(token in text for token in self.special) else super().cut(text)

    def encode_part(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def whole_tokens(self) -> frozenset[str]:
        """The vocabulary's strings that encode alone as one token."""
        vocabulary = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        texts = [self.tokenizer.decode([i], skip_special_tokens=False) for i in vocabulary]
        return frozenset(text for i, text in zip(vocabulary, texts, strict=True) if self.encode_part(text) == [i])


@lru_cache(maxsize=2)
def encoder(definition: str) -> LibraryEncoder:
    """One encoder per worker process, kept for later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LibraryEncoder(definition)


def count_tokens(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without begin, end or padding tokens.

    The tokenizer's definition and the proven strings go to the executors as a broadcast; both
    are as large as the vocabulary, whatever the data.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast((definition, encoder(definition).whole_tokens()))

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder, whole = encoder(shared.value[0]), shared.value[1]
        for batch in texts:
            totals = []
            for value in batch:
                parts = coder.cut(value) if value else []
                rest = [part for part in parts if part not in whole]
                totals.append(len(parts) - len(rest) + sum(map(len, map(coder.__getitem__, rest))) // 4)
            yield pd.Series(totals, dtype="int64")

    return counted(text)


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    return (
        documents(spark, root)
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(spark, text, path).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
