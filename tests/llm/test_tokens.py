"""Token counts, ids and packing against the tokenizer libraries themselves."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from gridframe.llm import byte_bpe, packing, tokens
from llm.conftest import ODD

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "a", "b'", "it's", "19", "é", "中", "<|endoftext|>", "!", "́", "²"]


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 9))) for _ in range(n)]


def test_parts_encode_like_whole_texts(tokenizers):
    definition = Path(tokenizers, "byte_bpe_50k.json").read_text()
    library, coder = Tokenizer.from_str(definition), tokens.LibraryEncoder(definition)
    for text in odd_texts(5_000):
        assert coder.encode(text) == tokens.id_bytes(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_frequent_parts_survive_a_full_table(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    definition = Path(tokenizers, "byte_bpe_50k.json").read_text()
    coder, library = tokens.LibraryEncoder(definition), Tokenizer.from_str(definition)
    for text in ["one two three four", "two five six seven", "eight two nine"]:
        assert coder.encode(text) == tokens.id_bytes(library.encode(text).ids)
        assert len(coder) <= 3


def test_counts_match_the_library(odd_docs, spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    found = odd_docs.select("doc_id", tokens.count_tokens(spark, odd_docs["text"], path).alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: len(library.encode(t or "").ids) for i, t in enumerate(ODD + ODD)}


def test_rank_merges_match_the_library_and_decode_back(tokenizers):
    coder = byte_bpe.RankEncoder(Path(tokenizers, "byte_bpe_50k.tiktoken").read_bytes())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text in [*odd_texts(5_000), "unbelievably", "x" * 5_000]:
        ids = coder.encode(text)
        assert ids == tokens.id_bytes(library.encode_ordinary(text)), repr(text)
        assert coder.decode(ids) == text.encode()


def test_odd_texts_survive_the_round_trip(odd_docs, spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    ids = odd_docs.select("text", byte_bpe.encode(spark, odd_docs["text"], path).alias("ids"))
    for row in ids.select("text", byte_bpe.decode(spark, ids["ids"], path).alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")


def test_stored_documents_round_trip(spark, scratch, odd_docs, tokenizers):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    ranks = byte_bpe.RankEncoder(Path(tokenizers, "byte_bpe_50k.tiktoken").read_bytes()).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.document_round_trip(spark, scratch).collect():
        text = (ODD + ODD)[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(tokens.id_bytes(ids)).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_best_fit_fills_bins_without_overlap_and_bounds_hold():
    rng = np.random.default_rng(2)
    for lengths in [rng.integers(1, 100, 500), np.full(7, 51), np.array([60, 60, 40, 40]), np.array([34] * 9)]:
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        for place in set(bins):
            inside = np.flatnonzero(bins == place)
            inside = inside[np.argsort(offsets[inside])]
            assert (offsets[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
            assert lengths[inside].sum() <= 100
        assert packing.fewest_bins(lengths, 100) <= bins.max() + 1
    assert packing.fewest_bins(np.full(7, 51), 100) == 7
    assert packing.fewest_bins(np.array([34] * 9), 100) == 5


def test_pieces_carry_all_tokens_in_order(odd_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(odd_docs, path).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = tokens.id_bytes([*library.encode((ODD + ODD)[doc_id] or "").ids, 0])
        assert b"".join(map(bytes, rows["ids"])) == ids
        assert (rows["length"][1:] == packing.CAPACITY).all() and rows["length"].max() <= packing.CAPACITY
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()


def test_pools_with_a_gap_exchange_pieces(spark):
    pieces = spark.range(4_000).selectExpr("id as doc_id", "1 + (id * 7919) % 1500 as length", "'kept' as row")
    placed = packing.pack_pieces(pieces, pool=100).toPandas()
    assert len(placed) == 4_000 and set(placed["row"]) == {"kept"}
    placed = placed.sort_values(["sequence_id", "offset"])
    sums = placed.groupby("sequence_id")["length"]
    assert (sums.cumsum() - placed["length"] == placed["offset"]).all()
    assert sums.sum().max() <= packing.CAPACITY
    assert placed["sequence_id"].nunique() <= 1.02 * packing.fewest_bins(placed["length"].to_numpy(), packing.CAPACITY)


def fewest_by_trial(lengths: list[int], capacity: int) -> int:
    """The least number of bins, by trying every place for every length."""
    best = len(lengths)

    def place(at: int, rooms: tuple[int, ...]):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= lengths[at]}.values():
            place(at + 1, (*rooms[:i], rooms[i] - lengths[at], *rooms[i + 1 :]))
        place(at + 1, (*rooms, capacity - lengths[at]))

    place(0, ())
    return best


def test_few_bins_on_small_inputs():
    rng = random.Random(4)
    more = 0
    for _ in range(150):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 9))]
        least = fewest_by_trial(sorted(lengths, reverse=True), 100)
        used = int(packing.best_fit_decreasing(np.array(lengths), 100)[0].max()) + 1
        assert packing.fewest_bins(np.array(lengths), 100) <= least <= used <= least + 1
        more += used - least
    assert more <= 5


def test_empty_tables(make_docs, spark, tokenizers):
    none = make_docs("x").where("false")
    assert packing.pack_documents(none, f"{tokenizers}/byte_bpe_50k.json").count() == 0
    assert none.select(tokens.count_tokens(spark, none["text"], f"{tokenizers}/byte_bpe_50k.json")).count() == 0
