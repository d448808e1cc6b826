"""Packing of tokenised documents into as few sequences of fixed length as possible.

Documents are encoded, closed with an end token, and cut where they exceed the sequence length.
The pieces are dealt to partitions, and each partition packs its own by best-fit decreasing.  A
lower bound from dual feasible functions tells how many sequences a partition needs at least.
Partitions that use no more are final.  The others have a gap: they exchange their pieces, in
pools twice as large up to a limit, and pack again, for as long as that saves a sequence.

Only lengths take part in packing, so a partition of many pieces is small.  Defined cases: a null
text counts as empty and is a piece that holds the end token alone.  Repeated rows are packed
each for itself.  Equal lengths are placed in the order of their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from gridframe.llm.common import documents, free_name, staged
from gridframe.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
POOL = 100_000
# Pools grow up to this many times their first size, so that a task can hold one.
LARGEST_GROWTH = 16


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Where a document is cut, all its pieces
    are full but for the first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(shared.value)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.encode(text or "") + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                found += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": batch["doc_id"].dtype})

    counts = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType())]
    return docs.select("doc_id", "text").mapInPandas(
        cut, StructType([docs.schema["doc_id"], *counts, StructField("ids", BinaryType())])
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every length: longest first, each into the fullest bin it fits."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0  # rooms: bit r is set while a bin with room r is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = place, capacity - room
        if left := room - length:
            by_room[left].append(place)
            rooms |= 1 << left
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins, from two families of dual feasible functions.

    Such a function maps lengths so that whatever fits one bin still sums to one bin at most; the
    mapped total is then a bound.  One family rounds lengths to multiples of ``capacity / k``, the
    other drops short lengths and fills up their complements.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    totals = [-(-int(sizes @ counts) // capacity)]
    for k in range(1, 33):
        whole, rest = np.divmod((k + 1) * sizes, capacity)
        mapped = np.where(rest == 0, k * sizes, whole * capacity)
        totals.append(-(-int(mapped @ counts) // (k * capacity)))
    for short in sizes[2 * sizes <= capacity]:
        mapped = np.where(sizes > capacity - short, capacity, np.where(sizes < short, 0, sizes))
        totals.append(-(-int(mapped @ counts) // capacity))
    return max(totals)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, pool: int = POOL) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from their column ``length``.

    Columns of these names are replaced.  Every sequence is filled from 0 without gaps.
    """
    row = free_name(pieces, "row")
    pieces = staged(pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()), "pieces")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        gap = int(bins.max()) + 1 - fewest_bins(lengths, capacity)
        return rows.assign(bin=bins, offset=offsets, gap=gap)

    waiting, final = pieces.select(F.col(row).alias("row"), "length").where(F.col("length") < capacity), []
    before, used_before = None, float("inf")  # how the waiting pieces were packed last
    for number in count():
        pools = max(1, -(-waiting.count() // (pool * min(2**number, LARGEST_GROWTH))))
        packed = staged(
            waiting.withColumn("pool", F.pmod(F.xxhash64("row", F.lit(number)), F.lit(pools)))
            .groupBy("pool")
            .applyInPandas(pack, "row long, length long, pool long, bin long, offset long, gap long")
            .withColumn("sequence_id", F.lit(number << 52) + F.col("pool") * (1 << 32) + F.col("bin")),
            "packed",
        )
        starts = packed.where("offset = 0").agg(F.count("*").alias("used"), F.count_if(F.col("gap") > 0).alias("open")).first()
        if starts.used >= used_before:
            final.append(before)
            break
        if pools == 1 or not starts.open:
            final.append(packed)
            break
        final.append(packed.where("gap = 0"))
        before, used_before = packed.where("gap > 0"), starts.open
        waiting = before.select("row", "length")
    placed = reduce(DataFrame.unionAll, final).select(F.col("row").alias(row), "sequence_id", "offset")
    # Full pieces are sequences of their own.
    return (
        pieces.join(placed, row, "left")
        .withColumns({"sequence_id": F.coalesce("sequence_id", -1 - F.col(row)), "offset": F.coalesce("offset", F.lit(0).cast("long"))})
        .drop(row)
    )


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Place of every piece of the documents, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_sequences(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every stored document packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, root), tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
