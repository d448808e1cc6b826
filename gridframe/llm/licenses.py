"""Texts that are a known licence, found by the digest of their canonical form.

The canonical form has lower case, no copyright lines, one spelling of words that have several,
and only letters and digits, single-spaced.  It has no title above the short licences (MIT, ISC,
BSD), and none of the names that their conditions and disclaimers mention.  Two texts that differ
in nothing else get the same digest, and the digests of whole documents are hash-joined with those
of the known licences.
Everything is built-in column functions.

Defined cases: a null text has a null digest; an empty text, or one of copyright lines alone, has
the digest of the empty text.  Neither is a licence.  Repeated rows each get a result.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents

# Spellings that licence texts use for the same word or part of a word, and the one kept.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "and or distribute": "and distribute",
    "philosophy why not lgpl": "licenses why not lgpl",
}

# Words after "copyright" where a licence's own sentence goes on, and no holder is named.
NO_HOLDER = (
    "also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|is|laws?|licen[sc]es?|like|lines?|notices?|on|or|owners?"
    "|ownership|patents?|permissions?|statements?|the (?:library|software)|those|treaty"
)

# A line that names a holder or a year, or only reserves rights; not one that merely wraps there.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\r\n(©]*+(?:copyright:?\s*+(?:\(c\)|©|[0-9]{4}|[<\[{])"
    rf"|copyright:?[ \t]++(?!(?:{NO_HOLDER})\b)\p{{L}}|\(c\)[ \t]++(?!you\b)|©|all rights reserved)[^\r\n]*+"
)

# What differs between copies of one licence, in lower-case words: its title, the numbers of a short
# list, and the holder's name in the conditions and the disclaimer.
VARIABLE_PARTS = {
    r"^(?:(?:the|this|software|is|released|licensed|under|new|revised|modified|simplified|mit|x11|expat|isc|bsd|[23]|two|three"
    r"|clause|style|license) )++(?=permission |redistribution )": "",
    r"\b[1-3a-d] (?=redistributions |neither the name|you must |if the work )": "",
    r"\bneither the names? of .{1,300}? nor the names? of (?:(?:its|their|any|other|the) )*+contributors\b": "neither holder nor contributors",
    r"\bsoftware is provided by .{1,300}? as is\b": "software is provided by holder as is",
    r"\bas is and .{1,300}? disclaims? all warranties\b": "as is and holder disclaims all warranties",
    r"\bin no event shall .{1,300}? be liable\b": "in no event shall holder be liable",
}

# Licences often come without the appendix that follows these words, or without the words as well.
LAST_WORDS = "END OF TERMS AND CONDITIONS"


def canonical_text(text: Column) -> Column:
    words = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}]+", " ")
    for spelling, common in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(common))
    words = F.trim(words)
    for pattern, common in VARIABLE_PARTS.items():
        words = F.regexp_replace(words, pattern, common)
    return words


def canonical_digest(text: Column) -> Column:
    return F.sha2(canonical_text(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Names and canonical digests of the licence texts kept beside this module, with and without appendix."""
    texts = set()
    for file in files(__package__).joinpath("license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(LAST_WORDS)
        texts |= {(file.name.removesuffix(".txt"), form) for form in (text, terms + end, terms)}
    return spark.createDataFrame(sorted(texts), "license_id string, text string").select(
        "license_id", canonical_digest(F.col("text")).alias("digest")
    )


def match_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: its canonical digest and the known licence that it is, or null."""
    return (
        docs.select("doc_id", canonical_digest(F.col("text")).alias("digest"))
        .join(known.groupBy("digest").agg(F.min("license_id").alias("license_id")), "digest", "left")
        .select("doc_id", "digest", "license_id", F.col("license_id").isNotNull().alias("is_license"))
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which stored documents are, as a whole, a known licence text."""
    return match_licenses(documents(spark, root), known_licenses(spark))
