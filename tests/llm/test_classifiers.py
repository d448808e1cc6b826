"""Quality rules, language, toxicity, licences and personal data.

All texts, names, numbers and credentials here are made up for the tests.
"""

import itertools
import math
import random
import re

import numpy as np
import pytest

from gridframe.llm import language, licenses, pii, quality, toxicity
from llm.conftest import ODD


def plain_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_text_counts_match_plain_counting():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é ", " ", "\n", "#", "C ", "\x1c"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        n_words, chars, symbols, n_lines, dup, repeats, _ = quality.features_of(text)
        assert (n_words, chars, symbols) == (len(words), sum(map(len, words)), text.count("#"))
        assert (n_lines, dup, repeats) == (len(lines), len(lines) - len(set(lines)), plain_repeats(words))


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 10, 0.3), (2, 40, 0.2), (5, 30, 0.5), (10, 10, 0.5)]:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.binomial_tail(k, n, p) == pytest.approx(exact) or k >= n * p


def test_rules_need_enough_labels_and_spare_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 4 else good.replace(" ", "### "), "en") for i in range(4_000)] + [(4_000, good, None), (4_001, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(4_000)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (i % 4 > 0) for i in range(4_000)) and kept[4_000] and not kept[4_001]
    few = quality.judge_quality(docs, labels.limit(40))
    assert few.where("not kept").count() == 1


def test_small_strata_share_cutoffs(spark):
    good = " ".join(f"word{i}" for i in range(60))
    langs = ["en"] * 2_000 + ["de"] * 600 + ["fr"] * 600
    rows = [(i, good, lang) for i, lang in enumerate(langs)]
    bad = [(-1 - i, good.replace(" ", "### "), lang) for i, lang in enumerate(["en", "de", "fr", "it", None])]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(langs))], "doc_id long, quality int")
    for some in (labels, labels.where("doc_id < 2300")):  # the second leaves too few in de and fr together
        judged = quality.judge_quality(docs, some)
        assert {r.doc_id for r in judged.where("not kept").collect()} == {-1, -2, -3, -4, -5}


def test_an_unsafe_rule_stays_off_in_a_large_stratum(spark):
    good = " ".join(map("".join, itertools.product("abcd", repeat=3)))
    rows = [(i, good.upper() if lang == "xx" else good, lang) for i, lang in enumerate(["en"] * 2_000 + ["xx"] * 2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality.judge_quality(docs, labels).where("not kept").count() == 0


def test_quality_of_odd_and_empty_tables(odd_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge_quality(odd_docs, labels).count() == 2 * len(ODD)
    assert quality.judge_quality(odd_docs.where("false"), labels).count() == 0


def test_word_probability_sums_all_segmentations():
    vocabulary = language.Vocabulary(["a", "ab", "b", "ba", "▁a", "▁"])
    chances = language.model_table(vocabulary.size, 2)
    chances[: vocabulary.size] = np.random.default_rng(1).random((vocabulary.size, 2))
    pieces = dict(zip(["a", "ab", "b", "ba", "▁a", "▁"], chances))
    words = ["▁abab", "b", "▁bx", "aba"]
    found = language.Lattice(words, vocabulary).log_likelihood(chances)
    for word, row in zip(words, found):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            edges = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            total += np.prod([pieces.get(p, np.full(2, language.UNSEEN if len(p) == 1 else 0)) for p in parts], axis=0)
        assert row == pytest.approx(np.log(total))


def test_pieces_of_any_length_count(tokenizers):
    assert {"authorization", "addeventlistener"} <= {p.removeprefix("▁") for p in language.pieces_of(f"{tokenizers}/piece_bpe_32k.model")}
    vocabulary = language.Vocabulary(["a", "a" * 20])
    chances = language.model_table(vocabulary.size, 1)
    chances[:2, 0] = 0.5, 0.25
    assert language.Lattice(["a" * 20], vocabulary).log_likelihood(chances)[0, 0] == pytest.approx(np.log(0.5**20 + 0.25))


def test_long_words_sum_all_segmentations(monkeypatch):
    vocabulary = language.Vocabulary(["a", "ab", "b", "ba", "bab", "▁a", "▁"])
    chances = language.model_table(vocabulary.size, 2)
    chances[: vocabulary.size] = np.random.default_rng(1).random((vocabulary.size, 2))
    chances /= chances.sum(axis=0)
    rng = random.Random(3)
    words = ["▁" + "".join(rng.choices("abx", k=length)) for length in (1, 2, 5, 9, 40)]
    expected = language.Lattice(words, vocabulary).log_likelihood(chances)
    for at_once in (2, 3, 7, 100):
        monkeypatch.setattr(language, "LETTERS_AT_ONCE", at_once)
        for word, row in zip(words, expected):
            assert language.long_log_likelihood(word, vocabulary, chances) == pytest.approx(row)
    model = language.LanguageModel(vocabulary, ["x", "y"], chances)
    model.remember({"ab" * 30_000, *words})
    assert np.isfinite(model.known[model.rows["ab" * 30_000]]).all()
    assert model.known[model.rows[words[4]]] == pytest.approx(expected[4])


def test_languages_are_told_apart(make_docs, spark, tokenizers):
    samples = {"en": "the house and the river were there", "de": "das haus und der fluss waren dort nicht", "fr": "la maison et la rivière étaient là"}
    rng = random.Random(2)
    texts = [" ".join(rng.choices(samples[lang].split(), k=30)) for lang in samples for _ in range(20)]
    docs = make_docs(*texts, *ODD, langs=[lang for lang in samples for _ in range(20)] + [None] * len(ODD))
    model = language.learn_languages(docs, f"{tokenizers}/piece_bpe_32k.model")
    found = docs.select("doc_id", "text", "lang", language.language_of(spark, docs["text"], model).alias("p")).collect()
    for row in found:
        if row.lang:
            assert row.p.lang == row.lang and 0.5 < row.p.score <= 1
        elif not re.search(r"[^\W\d_]", row.text or ""):
            assert (row.p.lang, row.p.score) == ("und", 0)
    nothing = language.learn_languages(docs.where("false"), f"{tokenizers}/piece_bpe_32k.model")
    assert nothing.predict(["text"]) == [("und", 0.0)]


def test_rare_languages_are_learned_from_a_bounded_sample(make_docs, tokenizers):
    rare = {"de": "das haus und der fluss", "fr": "la maison et la rivière", "es": "la casa y el río"}
    langs = ["en"] * 4_000 + [lang for lang in rare for _ in range(8)]
    docs = make_docs(*[rare.get(lang, "the house and the river") for lang in langs], langs=langs)
    model = language.learn_languages(docs, f"{tokenizers}/piece_bpe_32k.model", max_training_docs=80)
    assert [found for found, _ in model.predict(list(rare.values()))] == list(rare)
    assert language.training_shares({"a": 100, "b": 10, "c": 1_000}, 110) == {"b": 1, "a": 0.5, "c": 0.05}


def test_toxic_words_are_learned():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [text + " You GRUMBLER now" if bad else text for text, bad in zip(texts, toxic)]
    model = toxicity.fit(texts[:300], toxic[:300])
    scores = np.array([model.score(text) for text in texts[300:]])
    assert ((scores >= 0.3) == toxic[300:]).all()
    assert all(0 <= model.score(text) <= 1 for text in ODD)


def test_toxicity_without_two_classes(make_docs, spark):
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(make_docs(*ODD), labels)
    assert {model.score(text) for text in ODD} == {0.0}


def test_licence_variants_share_a_digest(make_docs, spark):
    known = licenses.known_licenses(spark)
    mit = (licenses.files("gridframe.llm") / "license_texts" / "MIT.txt").read_text()
    wrapped = "Copyright (c) 2020 A. Person\n\n" + " ".join(mit.upper().split()).replace("SUBLICENSE", "sublicence")
    found = licenses.match_licenses(make_docs(mit, wrapped, mit + " but not for you", "Copyright 2001 B", *ODD), known).collect()
    assert [r.license_id for r in sorted(found, key=lambda r: r.doc_id)] == ["MIT", "MIT", None, None] + [None] * len(ODD)


def test_usual_forms_of_licences_are_found(make_docs, spark):
    stored = lambda name: (licenses.files("gridframe.llm") / "license_texts" / f"{name}.txt").read_text()
    mit, bsd, apache = stored("MIT"), stored("BSD-3-Clause"), stored("Apache-2.0")
    named = bsd.replace("the University", "the copyright holder").replace("REGENTS", "COPYRIGHT HOLDERS")
    bullets = re.sub(r"(?m)^[123]\.", "*", bsd.replace("the University", "Some Works, Inc."))
    two = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", named)
    texts = {
        "MIT License\n\nCopyright Some Name\n\n" + mit: "MIT",
        "The MIT License (MIT)\n\nCopyright (c) 2020 Some Name\n\n" + mit: "MIT",
        "ISC License\n\n" + stored("ISC").replace("THE AUTHOR DISCLAIMS", "SOME NAME DISCLAIMS"): "ISC",
        "BSD 3-Clause License\n\nCopyright (c) 2020, Some Name\nAll rights reserved.\n\n" + named: "BSD-3-Clause",
        bullets: "BSD-3-Clause",
        "BSD 2-Clause License\n\n" + two: "BSD-2-Clause",
        apache[: apache.index("APPENDIX")]: "Apache-2.0",
        " ".join(apache[: apache.index("END OF TERMS")].split()): "Apache-2.0",
        mit.replace("The above copyright notice", "No copyright notice"): None,
        "MIT License": None,
    }
    found = licenses.match_licenses(make_docs(*texts), licenses.known_licenses(spark)).collect()
    assert [r.license_id for r in sorted(found, key=lambda r: r.doc_id)] == list(texts.values())


@pytest.mark.parametrize("end", ["\r\n", "\r"])
def test_licences_with_other_line_ends(make_docs, spark, end):
    mit = (licenses.files("gridframe.llm") / "license_texts" / "MIT.txt").read_text()
    docs = make_docs(("Copyright (c) 2020 Some Name\n\n" + mit).replace("\n", end))
    assert licenses.match_licenses(docs, licenses.known_licenses(spark)).first().license_id == "MIT"


def test_base_spans_follow_their_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(4)
    bits = ["a", "@", ".", "b-c", "1", "255", "300", " ", "+", "(", ")", "4111 1111 1111 1111", "-", "é", "+1 (555) 010-9999"]
    for _ in range(4_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        plain = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if pii.confirmed(kind, m.group())]
        found = [span[:3] for span in pii.find_spans(text) if span[0] in pii.ALWAYS]
        assert found == sorted(plain, key=lambda s: (s[1], pii.KINDS.index(s[0]))), repr(text)


def test_checksums_and_context_decide():
    kinds = lambda text: [span[0] for span in pii.find_spans(text)]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    account = "ES91 2100 0418 4502 0005 1332"
    for after in ["", " OK", " THEN PAY", " now"]:
        assert pii.find_spans(f"IBAN {account}{after}")[-1][:3] == ("iban", 5, 5 + len(account))
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"] and "iban" not in kinds("GB83 WEST 1234 5698 7654 32")
    assert kinds("ssn: 123-45-6789") == ["identity"] and kinds("part 123-45-6789") == []
    assert kinds("token = 0123456789abcdef0123456789abcdef") == ["secret"] and kinds("0123456789abcdef0123456789abcdef") == []
    assert pii.redact("mail a@b.example now") == "mail <EMAIL> now" and pii.redact(None) is None


def test_personal_data_in_odd_texts(odd_docs):
    found = odd_docs.select("text", pii.personal_spans("text").alias("s"), pii.redacted("text").alias("clean")).collect()
    assert all(r.s == [] and r.clean == r.text for r in found)


def test_long_runs_of_words_are_no_licence(make_docs, spark):
    text = "neither the name of x nor the names of " + "the " * 100_000
    assert licenses.match_licenses(make_docs(text), licenses.known_licenses(spark)).first().license_id is None


def test_signs_alone_have_no_language(tokenizers):
    assert language.stretches("½ ² Ⅷ 12 _ x² ¼") == ["▁x²"]


def test_toxicity_sample_is_bounded_in_bytes(spark, monkeypatch):
    docs = spark.range(2_000).selectExpr("id as doc_id", "repeat('x', 100) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: len(texts))
    assert toxicity.learn_toxicity(docs, labels) == 2_000
    assert 100 < toxicity.learn_toxicity(docs, labels, max_training_bytes=20_000) < 300
    assert toxicity.learn_toxicity(docs.where("false"), labels) == 0
