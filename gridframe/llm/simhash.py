"""Near-duplicate texts by SimHash, with vantage-point trees to find close fingerprints.

A fingerprint has 64 bits; each is the majority vote of the same bit over the hashes of the
text's word shingles.  Two documents are linked if their fingerprints differ in at most
``max_bits`` bits, and documents linked directly or through others form one group.

Close pairs are found exactly, without comparing all pairs:

* The bits are cut into ``SLICES`` slices.  Of two fingerprints within ``max_bits``, at least one
  slice differs in at most ``max_bits // SLICES`` bits (the radius).
* For each slice, a vantage-point tree splits the fingerprints again and again by their Hamming
  distance from a vantage point.  By the triangle inequality, two that are within the radius lie
  on the same side, or else within the radius of the boundary.  So a fingerprint belongs to one
  leaf and is sent as a visitor to those leaves beyond a boundary that it is close to.
* Inside a leaf the full fingerprints are compared.  Many that agree in a slice can't be split by
  its tree.  An overfull leaf is cut into blocks, and each pair of blocks is a task of its own.

The tree is built from a bounded sample, which decides how even the leaves are, never the result.
Equal fingerprints are one before the search, so groups of copies weigh as much as one text.  A
leaf reports each fingerprint's link to one representative of its group there, not all pairs.

Defined cases: null, empty and blank texts have no shingles and fingerprint zero, and are linked
like any other.  Fewer words than a shingle count as one shingle.  Rows with a null id take part;
a group of such rows alone has a null component id.  Repeated rows are members of one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridframe.llm.common import documents, free_name, staged
from gridframe.llm.components import connected_components

SLICES = 3
SAMPLE = 20_000
LEAF_SIZE = 4_000
MAX_LEAVES = 1 << 14
BLOCK_SIZE = 16_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[shingle_words:], at]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends)])
    return int(majority(np.frombuffer(hashes, np.uint8).reshape(-1, 8)))


def majority(hashes: np.ndarray) -> np.int64:
    """Bits set in over half of the rows; each row is a big-endian 64-bit integer in bytes."""
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[first : first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes)).view(">i8")[0]


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(LongType())
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return computed(text)


def slice_masks() -> list[np.uint64]:
    edges = [64 * i // SLICES for i in range(SLICES + 1)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]


def grow_tree(sample: np.ndarray, mask: np.uint64, leaves: int, seed: int = 5) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage, boundary, inner, outer) of a vantage-point tree with about so many leaves.

    ``inner`` takes distances up to the boundary.  A child that is a leaf is ``-1 - leaf``.
    """
    rng = np.random.default_rng(seed)
    nodes: list[tuple[int, int, int, int]] = []
    n_leaves = 0

    def grow(points: np.ndarray, wanted: int) -> int:
        nonlocal n_leaves
        if wanted > 1 and len(points) > 1:
            best = None
            for vantage in rng.choice(points, min(4, len(points))):
                distances = np.bitwise_count((points ^ vantage) & mask)
                for boundary in np.unique(distances)[:-1]:
                    uneven = abs(2 * int((distances <= boundary).sum()) - len(points))
                    if best is None or uneven < best[0]:
                        best = uneven, int(vantage), int(boundary), distances <= boundary
            if best:
                _, vantage, boundary, inside = best
                place = len(nodes)
                nodes.append((0, 0, 0, 0))
                nodes[place] = vantage, boundary, grow(points[inside], wanted // 2), grow(points[~inside], wanted - wanted // 2)
                return place
        n_leaves += 1
        return -n_leaves

    grow(sample, leaves)
    return nodes


def route(values: np.ndarray, nodes: list[tuple[int, int, int, int]], mask: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, positions, at home) for every leaf that values belong to or visit.

    Visitors only cross outwards: of two close values on either side of a boundary, the inner one
    visits the outer one's leaf.
    """
    waiting = [(0 if nodes else -1, np.arange(len(values)), np.ones(len(values), bool))]
    while waiting:
        node, rows, home = waiting.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -1 - node, rows, home
            continue
        vantage, boundary, inner, outer = nodes[node]
        distances = np.bitwise_count((values[rows] ^ np.uint64(vantage)) & mask).astype(np.int64)
        inside = distances <= boundary
        # A visitor looks for values that live here, on either side of the boundary.
        enters = inside | (~home & (distances <= boundary + radius))
        leaves = ~inside | (distances > boundary - radius)
        waiting.append((inner, rows[enters], home[enters]))
        waiting.append((outer, rows[leaves], home[leaves] & ~inside[leaves]))


def pair_blocks(values: np.ndarray, home: np.ndarray, residents: int, visitors: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(positions, pair, at home) for every pair of blocks that values of one leaf take part in.

    So many blocks of residents meet each other and those of visitors.  Of two blocks that meet,
    the first is at home and the second visits it.
    """
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    own = np.where(home, mixed % np.uint64(residents), residents + mixed % np.uint64(max(1, visitors))).astype(np.int64)
    for other in range(residents + visitors):
        rows = np.flatnonzero(home | (other < residents))
        block = own[rows]
        yield rows, np.minimum(block, other) * (residents + visitors) + np.maximum(block, other), block <= other


def links_within(values: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from values to a representative of their group, covering all pairs with one at home."""
    residents, visitors = np.flatnonzero(home), np.flatnonzero(~home)
    near = np.zeros(len(values), bool)
    for rows in (residents, visitors):
        for first in range(0, len(rows), 256):
            some = rows[first : first + 256]
            close = np.bitwise_count(values[some, None] ^ values[residents]) <= max_bits
            if rows is residents:
                close[np.arange(len(some)), first + np.arange(len(some))] = False
            near[some] |= close.any(axis=1)
            near[residents] |= close.any(axis=0)
    unseen, links = values[near], [np.zeros((0, 2), np.uint64)]
    while len(unseen):
        start, queue, unseen = unseen[0], [unseen[0]], unseen[1:]
        while queue and len(unseen):
            close = np.bitwise_count(unseen ^ queue.pop()) <= max_bits
            if close.any():
                found, unseen = unseen[close], unseen[~close]
                queue += list(found)
                links.append(np.stack([found, np.full(len(found), start)], axis=1))
    return tuple(np.concatenate(links).T)


def meetings(distinct: DataFrame, max_bits: int, block_size: int) -> DataFrame:
    """Fingerprints by the ``leaf`` and ``pair`` of blocks in which they are compared."""
    total = distinct.count()
    rows = distinct.sample(min(1.0, SAMPLE / max(1, total)), seed=11).limit(2 * SAMPLE).toPandas()
    sample = rows["fp"].to_numpy(np.int64).view(np.uint64)
    leaves = min(MAX_LEAVES, -(-total // LEAF_SIZE))
    masks, radius = slice_masks(), max_bits // SLICES
    trees = distinct.sparkSession.sparkContext.broadcast([grow_tree(sample, mask, leaves) for mask in masks])

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for number, (nodes, mask) in enumerate(zip(trees.value, masks)):
                for leaf, positions, home in route(values, nodes, mask, radius):
                    yield leaf * SLICES + number, values[positions], home

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for leaf, _, home in routed(batches):
            yield pd.DataFrame({"leaf": [leaf], "residents": [home.sum()], "visitors": [(~home).sum()]})

    overfull = {}
    if total > block_size:
        sizes = distinct.mapInPandas(count, "leaf long, residents long, visitors long").groupBy("leaf")
        sizes = sizes.agg(F.sum("residents").alias("residents"), F.sum("visitors").alias("visitors"))
        for leaf, residents, visitors in sizes.where(F.greatest("residents", "visitors") > block_size).collect():
            overfull[leaf] = max(1, -(-residents // block_size)), -(-visitors // block_size)
    blocks = distinct.sparkSession.sparkContext.broadcast(overfull)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for leaf, values, home in routed(batches):
            if leaf not in blocks.value:
                yield pd.DataFrame({"leaf": leaf, "pair": 0, "fp": values.view(np.int64), "home": home})
                continue
            for rows, pair, first in pair_blocks(values, home, *blocks.value[leaf]):
                yield pd.DataFrame({"leaf": leaf, "pair": pair, "fp": values[rows].view(np.int64), "home": first})

    return distinct.mapInPandas(send, "leaf long, pair long, fp long, home boolean")


def close_links(distinct: DataFrame, max_bits: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``max_bits`` of each other."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_within(rows["fp"].to_numpy(np.int64).view(np.uint64), rows["home"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        meetings(distinct, max_bits, block_size)
        .groupBy("leaf", "pair")
        .applyInPandas(compare, "a long, b long")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame, keep: list[str], into: str = "near", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The columns ``keep`` of every document and a struct column ``into`` with its group.

    The struct has ``fingerprint`` (hexadecimal), ``component_id``, the smallest ``doc_id`` of the
    group, and ``first``, true for exactly one row of a group, one with that id.
    """
    fp, row, least = (free_name(docs, name) for name in ("fp", "row", "least"))
    rows = staged(
        docs.select(
            *dict.fromkeys(["doc_id", *keep]),
            fingerprints(F.col("text"), shingle_words).alias(fp),
            F.monotonically_increasing_id().alias(row),
        ),
        "simhash",
    )
    # The smallest id, a null one last, and the first of several rows with it.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row")))
    distinct = staged(rows.groupBy(F.col(fp).alias("fp")).agg(first.alias("least")), "simhash-distinct")
    groups = connected_components(close_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = grouped.join(grouped.groupBy("component").agg(F.min("least").alias("first")), "component")
    return rows.join(firsts.select(F.col("fp").alias(fp), F.col("first").alias(least)), fp).select(
        *keep,
        F.struct(
            F.lower(F.lpad(F.hex(fp), 16, "0")).alias("fingerprint"),
            F.col(f"{least}.id").alias("component_id"),
            (F.col(f"{least}.row") == F.col(row)).alias("first"),
        ).alias(into),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return group_near_duplicates(documents(spark, root), ["doc_id"]).select("doc_id", "near.fingerprint", "near.component_id")
