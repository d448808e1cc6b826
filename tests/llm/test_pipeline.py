"""The corpus pipeline on a few documents made up for the test."""

import corpus_pipeline
from llm.conftest import ODD


def test_stages_drop_copies_and_keep_clean_documents(spark, make_docs, scratch):
    base = [" ".join(f"{w}{i}" for i in range(k, k + 80)) for k, w in enumerate(["river", "haus", "maison", "casa"])]
    texts = [*base, base[0].upper(), base[1] + " end", "1234 !!", "write to a@b.example " + base[2][::-1], *ODD]
    make_docs(*texts, langs=["en"] * len(texts)).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.columns == docs.columns
            result.write.parquet(f"{scratch}/{name}")
            docs = spark.read.parquet(f"{scratch}/{name}")
            kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert 6 not in kept["language"] and {0, 1, 2, 3, 7} <= set(kept["language"])
    assert 0 not in kept["exact copies"] and 4 in kept["exact copies"]
    assert {1, 5} & set(kept["near copies"]) and {2, 3, 4, 7} <= set(kept["near copies"])
    assert kept["personal data"][7].startswith("write to <EMAIL> ")
    assert {r.doc_id for r in result.select("doc_id").collect()} == set(kept["personal data"])


def test_run_survives_an_empty_table(spark, make_docs, scratch):
    make_docs("x").where("false").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
