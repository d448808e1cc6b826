"""Documents drawn so that their words are distributed like those of a target corpus.

Features are runs of words, hashed into buckets by CRC-32.  How much more often the target holds a
bucket than the documents do gives the bucket's gain, and a document weighs the mean gain of its
features.  Random noise of the right shape (Gumbel), fixed by the document's id, is added to the
weights, so that taking the highest scores draws without replacement in proportion to the weights.

CRC-32 is linear: a byte's share depends only on its value and its distance from the end.  All
features of many texts are hashed at once by looking these shares up in a table and XORing those of
each feature, together with a constant for its length.  Features longer than the table are hashed
in blocks that are folded into one value.

Defined cases: a null text has no words.  Documents without features weigh 0, and those with too few
words are never drawn.  Ties go to the smaller id; a missing id counts as empty text in the noise and
comes first in ties.  Repeated rows each take part.  Without target texts, all buckets of equal size gain alike.
Texts of any length are handled.  An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import documents, staged
from gridframe.sources.tables import read_table

# Bytes up to this distance from the end of a feature have a table of their own.
BLOCK = 64
# Shares of byte b at distance d: SHARES[d * 256 + b]; and the constants of lengths 0 to BLOCK.
LENGTH_CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)
SHARES = np.array(
    [zlib.crc32(bytes([byte]) + bytes(d)) ^ int(LENGTH_CONSTANTS[d + 1]) for d in range(BLOCK) for byte in range(256)], dtype=np.uint32
)

LETTERS = np.array([chr(b).isdigit() or chr(b).isalpha() if b < 128 else True for b in range(256)])
SMALL = np.array([b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b for b in range(256)], dtype=np.uint8)

# So many blocks are hashed at once, and texts are taken in slices of about so many bytes.
BLOCKS_AT_ONCE, BYTES_AT_ONCE = 1 << 14, 1 << 22
SCALE = 1000


def shift_tables() -> np.ndarray:
    """Per byte of a CRC, what it becomes when ``BLOCK`` more bytes follow."""
    moved = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for _ in range(BLOCK):
        moved = SHARES[moved & 255] ^ (moved >> 8)
    return moved


SHIFTS = shift_tables()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the stretches of ``data`` (bytes) with these starts and lengths, each 1 at least."""
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    sizes = np.full(int(blocks.sum()), BLOCK)
    sizes[first] = lengths - (blocks - 1) * BLOCK  # the first block of a span may be shorter
    begins = np.cumsum(sizes) - sizes
    begins += np.repeat(starts - begins[first], blocks)
    hashed = np.empty(len(sizes), dtype=np.uint32)
    for low in range(0, len(sizes), BLOCKS_AT_ONCE):
        size, begin = sizes[low : low + BLOCKS_AT_ONCE], begins[low : low + BLOCKS_AT_ONCE]
        ends = np.cumsum(size)
        at = np.arange(ends[-1])
        byte = data[at + np.repeat(begin - (ends - size), size)]
        shares = SHARES[(np.repeat(ends - 1, size) - at) * 256 + byte]
        hashed[low : low + BLOCKS_AT_ONCE] = np.bitwise_xor.reduceat(shares, ends - size) ^ LENGTH_CONSTANTS[size]
    total = hashed[first]
    longer = np.flatnonzero(blocks > 1)
    block = 1
    while len(longer):
        before = total[longer]
        for byte in range(4):
            total[longer] ^= SHIFTS[byte][(before >> (8 * byte)) & 255]
        total[longer] ^= before ^ hashed[first[longer] + block]
        block += 1
        longer = longer[blocks[longer] > block]
    return total


def hashed_features(data: np.ndarray, ends: np.ndarray, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of texts that lie in ``data`` one after another, up to ``ends``.

    Returns each feature's text and bucket, and each text's number of words.
    """
    data = SMALL[data]
    inside = LETTERS[data]
    opens, closes = inside.copy(), inside.copy()
    borders = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
    opens[1:] &= ~inside[:-1]
    opens[borders] = inside[borders]
    closes[:-1] &= ~inside[1:]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) + 1 - starts
    text_of = np.searchsorted(ends, starts, side="right")
    # The words again, each followed by one space.
    words = np.full(int(lengths.sum()) + len(lengths), 32, dtype=np.uint8)
    words[np.arange(len(words) - len(lengths)) + np.repeat(np.arange(len(lengths)), lengths)] = data[inside]
    stops = np.cumsum(lengths + 1) - 1
    starts = stops - lengths
    texts, found = [], []
    for n in range(1, max_words + 1):
        whole = np.flatnonzero(text_of[: len(text_of) - n + 1] == text_of[n - 1 :])
        texts.append(text_of[whole])
        found.append(crc32_of_spans(words, starts[whole], stops[whole + n - 1] - starts[whole]) % buckets)
    return np.concatenate(texts), np.concatenate(found), np.bincount(text_of, minlength=len(ends))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts (first, last + 1) with their bytes and where each ends in them."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BYTES_AT_ONCE, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low + 1 : high + 1] - offsets[low]
        low = high


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, ends in text_slices(batch.column("text")):
                totals += np.bincount(hashed_features(data, ends, max_words, buckets)[1], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    found = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; one is added to all counts."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def weigh(docs: DataFrame, keep: list[str], gains: np.ndarray, max_words: int) -> DataFrame:
    """The columns ``keep`` (as ``doc``), ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for low, high, data, ends in text_slices(batch.column("text")):
                text_of, found, rows[0, low:high] = hashed_features(data, ends, max_words, len(gains))
                rows[1, low:high] = np.bincount(text_of, minlength=high - low)
                # Sums of whole numbers below 2^53 are exact in doubles.
                rows[2, low:high] = np.bincount(text_of, weights=gains[found], minlength=high - low)
            rows[2] //= np.maximum(rows[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, rows)], ["doc", "n_words", "n_features", "weight"])

    rows = docs.select(F.struct(*keep).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    doc = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(weighed, f"doc {doc}, n_words long, n_features long, weight long")


def gumbel_noise(id: Column, seed: int) -> Column:
    """Whole noise from the first 32 bits of a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.ln(-F.ln((drawn + 0.5) / 2**32)))


def rank_highest(scored: DataFrame, able: Column, share: int, id: Column) -> DataFrame:
    """Add ``rank`` (from 1) to the highest ``share`` percent of the rows that are ``able``; null elsewhere.

    Scores are whole numbers in a range that doesn't grow with the table.  So the rows ahead of each
    score are counted first, and only rows of equal score are put in order together.
    """
    sizes = staged(scored.where(able).groupBy("score").count(), "score-sizes")
    wanted = (sizes.agg(F.sum("count")).first()[0] or 0) * share // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select(F.col("score").alias("at"), F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("ahead"))
    placed = scored.join(ahead.where(F.col("ahead") < wanted), able & (F.col("score") == F.col("at")), "left")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy(id))
    drawn = placed.where(F.col("ahead").isNotNull()).withColumn("rank", place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.where(F.col("ahead").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("at", "ahead")


def resample(
    docs: DataFrame,
    target: DataFrame,
    keep: list[str],
    share: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Every document with its weight and score; those drawn, ``share`` percent, have a ``rank``.

    The columns ``keep`` come as the struct ``doc``.  Features are runs of 1 to ``max_words`` words.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    weighed = weigh(docs, list(dict.fromkeys([*keep, "doc_id"])), gains, max_words)
    scored = staged(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc.doc_id"), seed)), "resampling-scores")
    return rank_highest(scored, F.col("n_words") >= min_words, share, F.col("doc.doc_id"))


def document_sample(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents drawn to resemble the benchmark texts."""
    drawn = resample(documents(spark, root), read_table(spark, root, "benchmark"), ["doc_id"])
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")
