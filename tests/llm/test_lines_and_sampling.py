"""Shared lines and importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from gridframe.llm import line_dedup, resampling
from llm.conftest import ODD


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_lines(texts: dict[int, str | None], min_length: int, min_docs: int) -> dict[int, tuple[str, int, int]]:
    key = lambda line: fold(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_the_last_document(make_docs):
    rng = random.Random(3)
    lines = ["", " ", "short", "ÄÖ long enough line", "äÖ long enough line", "A long enough LINE\r", "\ta long enough line ", "x" * 50, "one more line here"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(60)] + ODD + ODD + ["\n".join(["A long enough line"] * 3_000)]
    found = line_dedup.drop_shared_lines(make_docs(*texts), ["doc_id", "row", "digest"], min_length=12, min_docs=5)
    assert {r.doc_id: tuple(r.lines) for r in found.collect()} == plain_lines(dict(enumerate(texts)), 12, 5)


def test_lines_without_ids_and_repeated_rows(spark):
    line = "made up for the test"
    rows = [(None, line), (None, f"{line}\nx"), (1, line), (1, line), (2, f"{line}\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_shared_lines(docs, ["doc_id"], min_length=5, min_docs=3)
    assert sorted((str(r.doc_id), *r.lines) for r in found.collect()) == [
        ("1", "", 1, 1), ("1", "", 1, 1), ("2", f"{line}\n{line}", 2, 0), ("None", "", 1, 1), ("None", "x", 2, 1)
    ]
    assert line_dedup.drop_shared_lines(docs, ["doc_id"], min_length=5, min_docs=4).where("lines.n_dropped > 0").count() == 0
    assert line_dedup.drop_shared_lines(docs.where("doc_id > 5"), ["doc_id"]).count() == 0


def test_runs_stay_few_and_share_no_digest(spark, scratch):
    runs = line_dedup.LineRuns(scratch, "long")
    for batch in range(7):
        rows = [(batch * 10 + i, bytes([i * (batch + 1) % 11])) for i in range(10)]
        runs.add_batch(spark.createDataFrame(rows, "doc_id long, digest binary"))
    assert {level: len(held) for level, held in runs.levels.items() if held} == {0: 1, 1: 1, 2: 1}
    held = runs.runs(spark)
    assert held.count() == held.select("digest").distinct().count() == 11
    holders = defaultdict(list)
    for batch in range(7):
        for i in range(10):
            holders[bytes([i * (batch + 1) % 11])].append(batch * 10 + i)
    totals = {bytes(r.digest): (r.n_docs, r.last_doc) for r in runs.totals(spark).collect()}
    assert totals == {digest: (len(ids), max(ids)) for digest, ids in holders.items()}


def test_document_lines_on_stored_documents(spark, scratch, make_docs):
    texts = [f"{'shared line ' * 5}\nown {i}" for i in range(8)] + [None]
    make_docs(*texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in line_dedup.document_lines(spark, scratch).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {i: (2, 1, digest(f"own {i}")) for i in range(7)} | {7: (2, 0, digest(texts[7])), 8: (1, 0, digest(""))}


def test_spans_hash_like_zlib():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 3_000, dtype=np.uint8)
    lengths = np.array([1, 2, 63, 64, 65, 128, 129, 1_000, 2_999, 7])
    starts = np.array([0, 2_998, 5, 6, 7, 8, 9, 1_500, 1, 0])
    plain = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
    assert resampling.crc32_of_spans(data, starts, lengths).tolist() == plain


def plain_features(text: str | None, max_words: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def plain_sample(texts: list[str | None], target: list[str | None], max_words: int, buckets: int):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s, t = (Counter(bucket(f) for text in side for f in plain_features(text, max_words)) for side in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, text in enumerate(texts):
        gains = [gain(bucket(f)) for f in plain_features(text, max_words)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((-score, i) for i, _, _, score in rows if len(plain_features(texts[i], 1)) >= 3)
    ranks = {i: rank for rank, (_, i) in enumerate(able[: len(able) * 10 // 100], 1)}
    return {(*row, ranks.get(row[0])) for row in rows}


def test_sample_equals_plain_computation(make_docs):
    rng = random.Random(8)
    words = ["Apple", "pear", "7", "é", "中文", "x" * 200, "a-b", "ZZ\x1c", "_"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(300)]
    target = ["pear Pear 7", None, "é apple " * 20]
    for max_words, buckets in [(1, 10_000), (3, 97)]:
        found = resampling.resample(make_docs(*texts), make_docs(*target), ["row"], min_words=3, max_words=max_words, buckets=buckets)
        rows = {(r.doc.doc_id, r.n_features, r.weight, r.score, r.rank) for r in found.collect()}
        assert rows == plain_sample(texts, target, max_words, buckets)


def test_equal_scores_rank_by_id_and_empty_tables(spark, make_docs):
    scored = spark.createDataFrame([(i, 5 if i % 2 else 7, i != 3) for i in range(20)], "id long, score long, able boolean")
    ranked = resampling.rank_highest(scored, resampling.F.col("able"), 65, resampling.F.col("id"))
    assert {r.id: r["rank"] for r in ranked.where("rank is not null").collect()} == {
        **{i: i // 2 + 1 for i in range(0, 20, 2)}, 1: 11, 5: 12
    }
    none = make_docs("a").where("doc_id > 5")
    assert resampling.resample(none, none, ["doc_id"]).count() == 0
