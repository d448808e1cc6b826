"""Exact and near copies against brute force."""

import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridframe.llm import exact_dedup, simhash
from gridframe.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B c", "a b c d", "Ä b c d e F g\nh \x1c i"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_overfull_leaves_are_compared_in_blocks(spark):
    rng = np.random.default_rng(4)
    # All agree in the lowest 21 bits, so one tree can't split them.
    values = np.unique(rng.integers(0, 2**12, 1_500, dtype=np.int64) << 21 | rng.integers(0, 2**12, 1_500, dtype=np.int64) << 45)
    distinct = spark.createDataFrame(pd.DataFrame({"fp": values}))
    sizes = simhash.meetings(distinct, 4, 100).groupBy("leaf", "pair").count().toPandas()["count"]
    assert sizes.max() < 300
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    labels = values.copy()
    while (new := np.where(close, labels[None, :], labels.max()).min(axis=1)).tolist() != labels.tolist():
        labels = new
    found = connected_components(simhash.close_links(distinct, 4, 100)).toPandas()
    component = dict(zip(found["node"], found["component"]))
    assert [component.get(v, v) for v in values.tolist()] == labels.tolist()


def test_links_reach_every_close_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1_500, dtype=np.int64)
    near = base[:600].copy()
    for _ in range(4):
        near ^= np.int64(1) << rng.integers(0, 63, 600)
    chain = [int(base[0])]
    for bit in range(0, 60, 3):
        chain.append(chain[-1] ^ (0b111 << bit))
    values = np.unique(np.concatenate([base, near, chain, [0]]))
    distinct = spark.createDataFrame(pd.DataFrame({"fp": values}))
    simhash_leaf, simhash.LEAF_SIZE = simhash.LEAF_SIZE, 50
    try:
        found = connected_components(simhash.close_links(distinct, 4)).toPandas()
    finally:
        simhash.LEAF_SIZE = simhash_leaf
    component = dict(zip(found["node"], found["component"]))
    labels = values.copy()
    while True:
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
        new = np.where(close, labels[None, :], labels.max()).min(axis=1)
        if (new == labels).all():
            break
        labels = new
    assert [component.get(v, v) for v in values.tolist()] == labels.tolist()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates_keep_columns_and_one_row_each(odd_docs):
    found = simhash.group_near_duplicates(odd_docs, odd_docs.columns, "found")
    assert found.columns == [*odd_docs.columns, "found"]
    rows = found.select("doc_id", "digest", "row", "found.*").toPandas()
    assert len(rows) == odd_docs.count() and set(rows["digest"]) == {"x"}
    firsts = rows[rows["first"]]
    assert (firsts["doc_id"] == firsts["component_id"]).all()
    assert sorted(firsts["component_id"]) == sorted(rows["component_id"].unique())


def test_rows_without_id_and_repeated_rows_form_groups(spark):
    rows = [(None, "same words here"), (5, "same words here"), (5, "same words here"), (None, "others"), (None, "others")]
    found = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), ["text"], "g")
    got = found.select("text", "g.component_id", "g.first").toPandas().groupby("text")
    assert got["first"].sum().to_dict() == {"same words here": 1, "others": 1}
    assert got["component_id"].max()["same words here"] == 5


def plain_groups(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    return {i: (max(group), len(group)) for group in groups.values() for i in group}


def test_exact_copies_match_plain_grouping(make_docs):
    texts = ["Same", "same", "SAME", "Ärger", "ärger", None, "", " ", "other", "x" * 50_000, "X" * 50_000]
    found = exact_dedup.group_copies(make_docs(*texts), ["doc_id", "row"], "c").select("doc_id", "c.*").collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_texts_that_share_a_digest_are_not_copies(make_docs):
    @F.pandas_udf(BinaryType())
    def one_digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda _: b"same", na_action=None)

    found = exact_dedup.group_copies(make_docs("a", "b", "b", "B"), ["text"], "c", digest=one_digest).select("text", "c.*").collect()
    assert sorted(r.text for r in found if r.kept) == ["B", "a"]


def test_state_goes_on_where_it_stopped(spark, make_docs, scratch):
    landed, state, seen = (f"{scratch}/{name}" for name in ("landed", "state", "seen"))
    for texts in (["a", "b"], ["a", "c", "a"]):
        docs = make_docs(*texts).withColumn("doc", F.struct("doc_id"))
        docs.select("doc", exact_dedup.text_digest("text").alias("digest"), F.col("doc_id").alias("row")).write.mode("append").parquet(landed)
        exact_dedup.remember_digests(spark, landed, state, seen)
    sizes = exact_dedup.latest_entries(spark, seen, "bigint").select("n").collect()
    assert sorted(r.n for r in sizes) == [1, 1, 3]


def test_empty_tables(make_docs):
    none = make_docs("x").where("false")
    assert exact_dedup.group_copies(none, none.columns).count() == 0
    assert simhash.group_near_duplicates(none, none.columns).count() == 0
