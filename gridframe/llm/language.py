"""Language of a text from unigram piece models that sum over all segmentations.

A fixed public subword vocabulary serves every language; a language is one probability per piece.
The probability of a word is the sum, over all ways to cut it into pieces, of the product of
their probabilities, computed by a forward pass over the word.  A text gets the language under
which its words are likeliest.  Piece probabilities are learned from labelled texts: each word
spreads its count over the pieces of its segmentations in proportion to their probability under
a uniform model.

Words are runs of letters in lower case, of any length.  Only for learning, runs over ``LONGEST``
letters are cut into stretches of that length.  Characters outside the vocabulary count as pieces
of a small fixed probability.

Defined cases: null texts and texts without a letter are ``und`` with score 0.  Equal texts get
equal results.  Without any labelled text nothing can be learned, and every text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridframe.llm.common import documents
from gridframe.llm.tokens import tokenizer_file

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 24
UNSEEN = 1e-7
# Numbers that a worker keeps for words it has met, and words scored at once: one per language each.
REMEMBERED = 1 << 21
SCORED_AT_ONCE = 80_000
WORDS_AT_ONCE = 20_000
LETTERS_AT_ONCE = 100_000
TEXTS_AT_ONCE = 500


def pieces_of(model_path: str) -> list[str]:
    """The vocabulary's pieces of letters.  A leading ``▁`` stands for a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix("▁").isalpha())


def words_of(text: str | None) -> list[str]:
    """The words of a text, each with its start mark."""
    # Signs such as fractions and Roman numerals are part of words, but no words of their own.
    return ["▁" + word for word in WORDS.findall((text or "").lower()) if word.isalpha() or any(map(str.isalpha, word))]


def stretches(text: str | None) -> list[str]:
    """The words of a text in stretches of bounded length."""
    return [word[i : i + LONGEST] for word in words_of(text) for i in range(0, len(word), LONGEST)]


def hashes_of(letters: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``, the hashes of all runs of so many letters."""
    hashes = letters + np.uint64(1)
    for length in range(1, longest + 1):
        if length > 1:
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[length - 1 :] + np.uint64(1)
        yield hashes


def letters_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class Vocabulary:
    """Pieces by the hash of their letters.

    Piece ``size`` stands for a letter that is no piece, ``size + 1`` for a longer run that is none.
    """

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces))
        hashes = np.array([list(hashes_of(letters_of(piece), len(piece)))[-1][0] for piece in pieces], np.uint64)
        self.ids = np.argsort(hashes)
        self.hashes = hashes[self.ids]
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, otherwise: int) -> np.ndarray:
        found = np.full(len(hashes), otherwise)
        maybe = np.flatnonzero(self.possible[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), self.size - 1)
        known = self.hashes[at] == hashes[maybe]
        found[maybe[known]] = self.ids[at[known]]
        return found


class Lattice:
    """All vocabulary pieces inside a list of words, the longest words first."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        self.order = np.argsort([-len(word) for word in words], kind="stable")
        self.lengths = np.array([len(words[i]) for i in self.order], np.int64)
        self.offsets = self.lengths.cumsum() - self.lengths
        letters = letters_of("".join(words[i] for i in self.order))
        self.pieces = [
            vocabulary.find(hashes, vocabulary.size + (length > 1))
            for length, hashes in enumerate(hashes_of(letters, vocabulary.longest), 1)
        ]

    def steps(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, pieces there), by end; the pieces are those of the first words."""
        for end in range(1, int(self.lengths.max(initial=0)) + 1):
            offsets = self.offsets[: np.searchsorted(-self.lengths, -end, side="right")]
            for start in range(max(0, end - len(self.pieces)), end):
                yield start, end, self.pieces[end - start - 1][offsets + start]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """``[position, word, language]``: summed probability of the segmentations up to there."""
        sums = np.zeros((int(self.lengths.max(initial=0)) + 1, len(self.lengths), chances.shape[1]))
        sums[0] = 1
        for start, end, pieces in self.steps():
            sums[end, : len(pieces)] += sums[start, : len(pieces)] * chances[pieces]
        return sums

    def log_likelihood(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word, in the order given, under each language."""
        result = np.empty((len(self.order), chances.shape[1]))
        result[self.order] = np.log(self.forward(chances)[self.lengths, np.arange(len(self.lengths))])
        return result

    def expected_pieces(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected number of each piece, words weighted, under one model."""
        words = np.arange(len(self.lengths))
        before = self.forward(chances)[:, :, 0]
        after, share = np.zeros_like(before), weights[self.order] / before[self.lengths, words]
        after[self.lengths, words] = 1
        counts = np.zeros(len(chances))
        for start, end, pieces in reversed(list(self.steps())):
            n = len(pieces)
            through = chances[pieces, 0] * after[end, :n]
            after[start, :n] += through
            counts += np.bincount(pieces, before[start, :n] * through * share[:n], len(chances))
        return counts


def long_log_likelihood(word: str, vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """Log probability of one long word under each language.

    Only the sums of the last few positions are kept.  They are scaled up before they vanish.
    """
    longest = vocabulary.longest
    sums, scale = np.zeros((longest, chances.shape[1])), np.zeros(chances.shape[1])
    sums[0] = 1  # the latest position first
    for first in range(0, len(word), LETTERS_AT_ONCE):
        known = min(first, longest - 1)  # letters before these, in which pieces may start
        letters = letters_of(word[first - known : first + LETTERS_AT_ONCE])
        ending = np.full((len(letters), longest), vocabulary.size + 1)
        for length, hashes in enumerate(hashes_of(letters, min(longest, len(letters))), 1):
            ending[length - 1 :, length - 1] = vocabulary.find(hashes, vocabulary.size + (length > 1))
        for pieces in ending[known:]:
            total = (sums * chances[pieces]).sum(axis=0)
            sums[1:] = sums[:-1]
            sums[0] = total
            if total.min() < 1e-100:
                sums /= total
                scale += np.log(total)
    return scale + np.log(sums[0])


def model_table(size: int, columns: int) -> np.ndarray:
    """Piece probabilities to be filled in, with those of the two stand-ins."""
    table = np.zeros((size + 2, columns))
    table[size] = UNSEEN
    return table


class LanguageModel:
    def __init__(self, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray):
        self.vocabulary, self.languages, self.chances = vocabulary, languages, chances
        self.rows: dict[str, int] = {}
        self.remembered = REMEMBERED // max(1, len(languages))
        self.known = np.zeros((self.remembered, len(languages)))

    def remember(self, words: set[str]) -> None:
        """Score the words that are new, some at a time, and forget others if there are too many."""
        missing = [word for word in words if word not in self.rows]
        if len(self.rows) + len(missing) > len(self.known):
            self.rows.clear()
            missing = list(words)
            self.known = np.zeros((max(self.remembered, len(missing)), len(self.languages)))
        short = [word for word in missing if len(word) <= LONGEST]
        at_once = max(1, SCORED_AT_ONCE // max(1, len(self.languages)))
        for first in range(0, len(short), at_once):
            some, at = short[first : first + at_once], len(self.rows)
            self.known[at : at + len(some)] = Lattice(some, self.vocabulary).log_likelihood(self.chances)
            self.rows.update(zip(some, range(at, at + len(some)), strict=True))
        for word in missing:
            if len(word) > LONGEST:
                self.known[len(self.rows)] = long_log_likelihood(word, self.vocabulary, self.chances)
                self.rows[word] = len(self.rows)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        split = [words_of(text) if self.languages else [] for text in texts]
        self.remember(set().union(*split))
        return [self.judge(words) if words else (UNKNOWN, 0.0) for words in split]

    def judge(self, words: list[str]) -> tuple[str, float]:
        fit = self.known[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(fit.argmax())
        return self.languages[best], float(1 / np.exp(fit - fit[best]).sum())


def training_shares(counts: dict[str, int], most: int) -> dict[str, float]:
    """The share of each language's texts to learn from: all of a rare one's, as many of each other's."""
    shares, left = {}, float(most)
    for i, (lang, n) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        taken = min(n, left / (len(counts) - i))
        shares[lang], left = taken / n, left - taken
    return shares


def learn_languages(labelled: DataFrame, model_path: str, max_training_docs: int = 20_000) -> LanguageModel:
    """Piece probabilities per language from rows of ``text`` and ``lang``.

    At most about ``max_training_docs`` rows are used, drawn at random by a fixed seed.  Each
    language has its own share of them, so rare ones are learned in a table of any size.  What
    reaches the driver is the model: one number per language and piece.
    """
    vocabulary = Vocabulary(pieces_of(model_path))
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    shares = training_shares({row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}, max_training_docs)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        uniform = model_table(vocabulary.size, 1)
        uniform[: vocabulary.size] = 1 / vocabulary.size
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(word for text in texts for word in stretches(text))
                some, counts = list(words), np.zeros(len(uniform))
                for first in range(0, len(some), WORDS_AT_ONCE):
                    part = some[first : first + WORDS_AT_ONCE]
                    counts += Lattice(part, vocabulary).expected_pieces(uniform, np.array([words[w] for w in part], float))
                used = counts[: vocabulary.size].nonzero()[0]
                yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used]})

    counts = (
        rows.sampleBy("lang", shares, seed=7).mapInPandas(spread, "lang string, piece long, n double")
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = model_table(vocabulary.size, len(languages))
    table[: vocabulary.size] = 0.01
    table[counts["piece"], [languages.index(lang) for lang in counts["lang"]]] += counts["n"]
    table[: vocabulary.size] /= table[: vocabulary.size].sum(axis=0)
    return LanguageModel(vocabulary, languages, table)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the share of the likeliest language from 0 to 1."""
    shared = spark.sparkContext.broadcast((model.vocabulary, model.languages, model.chances))

    @F.pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for batch in texts:
            some = [batch[first : first + TEXTS_AT_ONCE].tolist() for first in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pd.DataFrame([found for texts in some for found in model.predict(texts)], columns=["lang", "score"])

    return predicted(text)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept out of training: a fixed fifth of the ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted language of every stored document, learned from those not held out."""
    docs = documents(spark, root)
    model = learn_languages(docs.where(~held_out()), model_path or tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(spark, F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
