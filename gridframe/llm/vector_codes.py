"""Short codes for vectors, by codebooks that exact k-means fits over metric trees.

Components become integers, and each vector is cut into equal consecutive parts.  A codebook per
part position holds the entries that stand for its parts; a vector's code names the nearest entry
of each part.

Up to ``TREE_VECTORS`` vectors at a time get one tree per part position.  Trees grow from the
middle: parts gather around anchors far from each other, the anchors' balls are merged upwards in
pairs, and each is split further downwards in the same way.  Every ball keeps the sum and the
number of its parts.  A round walks down the trees with a list of entries that may be nearest.  A
ball hands on only those that can still win somewhere in it; when one is left, the ball's sum and
number go to that entry without a look at its parts.  Trees are written once and read by each
round, which sends at most one sum per entry and task.

Defined cases: vectors that are null, or hold a null or a number that isn't finite, are dropped.
Equal vectors get equal codes, and of equally near entries the one with the smallest index wins.
With fewer vectors than entries, the codebooks are as short.  An empty table gives no rows.
Vectors whose lengths differ or can't be cut evenly, and components so large that squared distances
exceed 64 bits, fail the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import staged
from gridframe.sources.tables import read_table

SCALE = 1024
TREE_VECTORS = 4_096
# Balls with no more parts than this are not split further.
LEAF_PARTS = 64

TREES = "rows array<struct<{keep}>>, points binary, orders array<binary>, balls array<binary>"


def usable(vector: Column) -> Column:
    """True for vectors without nulls, infinities and NaN."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if scaled.size and 4 * np.square(scaled).max() * scaled.shape[1] >= 2**62:
        raise ValueError("the vectors' components are too large")
    return scaled.astype(np.int64)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and entries, by row and column."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(largest) ** 2 * points.shape[1] < 2**53:  # doubles hold every step exactly
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return np.square(points).sum(1)[:, None] - 2 * (points @ entries.T) + np.square(entries).sum(1)


def ball_type(width: int) -> np.dtype:
    """A tree's balls: their stretch of the points in tree order, children (0: none), radius and sum."""
    return np.dtype([("first", "i4"), ("size", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("sum", "i8", (width,))])


def around_anchors(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` grouped by the nearest of about sqrt(n) anchors that lie far apart."""
    anchors = points[:1]
    owner = np.zeros(len(points), dtype=np.int64)
    away = np.linalg.norm(points - anchors[0], axis=1)
    for new in range(1, int(len(points) ** 0.5)):
        farthest = points[away.argmax()]
        if not away.max():
            break
        # A part closer to its anchor than half the way to the new one can't change over.
        half = np.linalg.norm(anchors - farthest, axis=1) / 2
        rows = np.flatnonzero(away > half[owner])
        distance = np.linalg.norm(points[rows] - farthest, axis=1)
        closer = distance < away[rows]
        owner[rows[closer]], away[rows[closer]] = new, distance[closer]
        anchors = np.vstack([anchors, farthest])
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])


def grow(points: np.ndarray, rows: np.ndarray) -> tuple:
    """The tree over ``rows`` as nested (rows, left, right)."""
    groups = around_anchors(points[rows]) if len(rows) > LEAF_PARTS else []
    if len(groups) < 2:
        return rows, None, None
    trees = [grow(points, rows[group]) for group in groups]
    size = np.array([len(group) for group in groups], dtype=np.float64)
    centre = np.array([points[tree[0]].mean(0) for tree in trees])
    radius = np.array([np.linalg.norm(points[tree[0]] - c, axis=1).max() for tree, c in zip(trees, centre, strict=True)])
    while len(trees) > 1:  # merge the two balls that fit into the smallest one
        apart = np.linalg.norm(centre[:, None] - centre[None, :], axis=2)
        reach = apart * (size / (size[:, None] + size)) + radius[:, None]
        joint = np.maximum(reach, reach.T)
        np.fill_diagonal(joint, np.inf)
        a, b = sorted(np.unravel_index(joint.argmin(), joint.shape))
        trees[a] = (np.concatenate([trees[a][0], trees[b][0]]), trees[a], trees[b])
        centre[a] = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        size[a], radius[a] = size[a] + size[b], joint[a, b]
        del trees[b]
        centre, size, radius = (np.delete(values, b, axis=0) for values in (centre, size, radius))
    return trees[0]


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``points`` in tree order, and the tree's balls, the root first."""
    root = grow(points.astype(np.float64), np.arange(len(points)))
    balls: list[tuple] = []
    waiting = [(root, 0, None, "")]
    while waiting:
        (rows, left, right), first, parent, side = waiting.pop()
        inside = points[rows]
        total = inside.sum(0)
        radius = np.linalg.norm(inside - total / len(rows), axis=1).max()
        if parent is not None:
            balls[parent][2 if side == "left" else 3] = len(balls)
        balls.append([first, len(rows), 0, 0, radius, total])
        if left:
            here = len(balls) - 1
            waiting += [(left, first, here, "left"), (right, first + len(left[0]), here, "right")]
    return root[0].astype(np.int32), np.array([tuple(ball) for ball in balls], dtype=ball_type(points.shape[1]))


def owned_stretches(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.void, np.ndarray]]:
    """Balls with the nearest entry of their parts: one for a wholly owned ball, else one for each part.

    ``points`` are in tree order.
    """
    _, first = np.unique(entries, axis=0, return_index=True)  # equal entries: only the first can win
    centres = balls["sum"] / balls["size"][:, None]
    spots = entries.astype(np.float64)
    waiting = [(0, np.sort(first))]
    while waiting:
        at, able = waiting.pop()
        ball = balls[at]
        if len(able) > 1 and ball["radius"]:
            away = np.square(spots[able] - centres[at]).sum(1)
            best = away.argmin()
            # Nowhere in the ball is an entry nearer than the best one if it lies beyond this margin.
            margin = 2 * ball["radius"] * np.linalg.norm(spots[able] - spots[able[best]], axis=1)
            able = able[away * (1 - 1e-9) <= away[best] + margin]
        if len(able) == 1:
            yield ball, able
        elif ball["left"]:
            waiting += [(ball["left"], able), (ball["right"], able)]
        else:
            alike = not ball["radius"]
            inside = points[ball["first"] : ball["first"] + (1 if alike else ball["size"])]
            yield ball, able[squared_distances(inside, entries[able]).argmin(1)]


def tree_totals(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per entry, the number of parts nearest to it and their sum."""
    totals = np.zeros((len(entries), 1 + points.shape[1]), dtype=np.int64)
    for ball, owners in owned_stretches(points, balls, entries):
        if len(owners) == 1:
            totals[owners[0], 0] += ball["size"]
            totals[owners[0], 1:] += ball["sum"]
        else:
            inside = points[ball["first"] : ball["first"] + ball["size"]]
            np.add.at(totals, owners, np.hstack([np.ones((len(inside), 1), dtype=np.int64), inside]))
    return totals


def tree_codes(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every part, in tree order."""
    codes = np.empty(len(points), dtype=np.int64)
    for ball, owners in owned_stretches(points, balls, entries):
        codes[ball["first"] : ball["first"] + ball["size"]] = owners
    return codes


def plant(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn rows (what to keep, vector) into trees over up to ``TREE_VECTORS`` of them."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                rows, vectors = batch.slice(start, TREE_VECTORS).columns
                lengths = set(vectors.value_lengths().to_pylist())
                if len(lengths) > 1 or not (length := lengths.pop()) or length % parts:
                    raise ValueError(f"vectors must have one length that {parts} divides")
                points = whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
                trees = [metric_tree(part) for part in np.split(points, parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                        pa.array([points.astype("<i4").tobytes()], pa.binary()),
                        pa.array([[order.tobytes() for order, _ in trees]], pa.list_(pa.binary())),
                        pa.array([[balls.tobytes() for _, balls in trees]], pa.list_(pa.binary())),
                    ],
                    ["rows", "points", "orders", "balls"],
                )

    return planted


def read_trees(points: bytes, orders: list[bytes], balls: list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per part position: the order of the tree, its parts in that order, and its balls."""
    vectors = np.frombuffer(points, dtype="<i4").reshape(-1, width * len(orders)).astype(np.int64)
    for part, (order, tree) in enumerate(zip(orders, balls, strict=True)):
        rows = np.frombuffer(order, dtype=np.int32)
        yield rows, vectors[rows, part * width : (part + 1) * width], np.frombuffer(tree, dtype=ball_type(width))


def column_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def refit(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them."""
    parts, entries, width = codebooks.shape
    names = ["part", "entry", "n", *(f"sum{i}" for i in range(width))]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, 1 + width), dtype=np.int64)
        for batch in batches:
            for row in column_rows(batch, "points", "orders", "balls"):
                for part, (_, points, balls) in enumerate(read_trees(*row, width)):
                    found[part] += tree_totals(points, balls, codebooks[part])
        part, entry = np.nonzero(found[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in (part, entry, *found[part, entry].T)], names)

    sums = trees.select("points", "orders", "balls").mapInArrow(totals, ", ".join(f"{name} long" for name in names))
    fitted = codebooks.copy()
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(*[F.sum(name) for name in names[2:]]).collect():
        fitted[part, entry] = np.array(total) // n
    return fitted


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The kept columns of every vector with its ``code`` and its squared distance ``error`` from it."""
    width = codebooks.shape[2]
    kept = trees.schema["rows"].dataType.elementType

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(column_rows(batch, "points", "orders", "balls")):
                rows = batch.column("rows").slice(at, 1).flatten()
                codes = np.empty((len(rows), len(codebooks)), dtype=np.uint8)
                error = np.zeros(len(rows), dtype=np.int64)
                for part, (order, points, balls) in enumerate(read_trees(*row, width)):
                    nearest = tree_codes(points, balls, codebooks[part])
                    codes[order, part] = nearest
                    error[order] += np.square(points - codebooks[part][nearest]).sum(1)
                text = [code.tobytes().hex() for code in codes]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(text, pa.string()), pa.array(error)], [*kept.names, "code", "error"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return trees.mapInArrow(encoded, f"{fields}, code string, error long")


def compress_vectors(
    vectors: DataFrame, keep: list[str], id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """The columns ``keep``, ``code`` and ``error`` of every usable vector, and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ids, and ``rounds`` rounds refit
    them.  A code has two hex digits per part, so there are at most 256 entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    able = vectors.where(usable(F.col(vector)))
    rows = able.select(F.struct(*keep).alias("rows"), F.col(vector).alias("vector"))
    fields = rows.schema["rows"].dataType.simpleString().removeprefix("struct<").removesuffix(">")
    trees = staged(rows.mapInArrow(plant(parts), TREES.format(keep=fields)), "vector-trees")
    first = [row[0] for row in able.orderBy(id, vector).limit(entries).select(vector).collect()]
    codebooks = np.stack(np.split(whole_numbers(np.array(first)), parts, axis=1)) if first else np.zeros((parts, 0, 0), dtype=np.int64)
    for _ in range(rounds if first else 0):
        codebooks = refit(trees, codebooks)
    return encode(trees, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the stored embeddings, with the error of each and of all that share its label."""
    codes, codebooks = compress_vectors(read_table(spark, root, "embeddings"), ["vec_id", "label"])
    codes = staged(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
