"""Byte-level BPE encoding and decoding by a rank map.

A text is split into words by the vocabulary's pattern.  A word starts as single bytes, and a fold
merges, again and again, the neighbours whose joined bytes have the lowest rank in the map.  Each
distinct word is merged once for as long as a worker remembers it.  Decoding looks every id up and
concatenates the binary pieces.

Defined cases: null and empty texts have no ids and decode to nothing.  Special tokens in a text
are ordinary text.  Equal texts get equal ids.  A word of any length takes time in proportion to
its length and the logarithm of it.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import unpack

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridframe.llm.common import documents
from gridframe.llm.tokens import PartEncoder, tokenizer_file

# The vocabulary's split pattern, with Unicode white space spelled out.
BLANK = r"\t-\r \x85\xa0  -     　"
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)


def merge_by_rank(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the lowest-ranked neighbours merge first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before = [*range(1, size + 1), 0], [*range(-1, size)]  # of the part that starts at a place
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two has merged with another part meanwhile
        ends[start], ends[middle], before[end] = end, 0, start
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heappush(pairs, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class RankEncoder(PartEncoder):
    def __init__(self, rank_file: bytes):
        super().__init__()
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {b64decode(piece): int(rank) for piece, rank in pairs}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}

    def encode_part(self, part: str) -> list[int]:
        return [i for word in WORD.findall(part) for i in merge_by_rank(word.encode(), self.ranks)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=2)
def rank_encoder(rank_file: bytes) -> RankEncoder:
    """One encoder per worker process, kept for later tasks."""
    return RankEncoder(rank_file)


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The ids of each text, as little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.pandas_udf(BinaryType())
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = rank_encoder(shared.value)
        for batch in texts:
            yield pd.Series([coder.encode(text) for text in batch], dtype=object)

    return encoded(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that ids stand for; bytes, as a run of ids need not be whole characters."""
    shared = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.pandas_udf(BinaryType())
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = rank_encoder(shared.value)
        for batch in ids:
            yield pd.Series([coder.decode(value) for value in batch], dtype=object)

    return decoded(ids)


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """``ids`` and the bytes they decode to (``decoded``), from one worker that holds the ranks once."""
    shared = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = rank_encoder(shared.value)
        for batch in texts:
            ids = [coder.encode(text) for text in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(value) for value in ids]}, dtype=object)

    return coded(text)


def document_round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of every stored document's ids and of the bytes they decode to."""
    path = ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")
    coded = documents(spark, root).select("doc_id", round_trip(spark, F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
