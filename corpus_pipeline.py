"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, root), works on everything that
the stage before it kept, and returns the columns of ``docs``; the last returns the packed pieces.
``run`` applies them to the stored documents and writes each stage's result before the next reads
it, so a lost executor or a stopped job never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents, free_name, staged
from gridframe.llm.exact_dedup import group_copies
from gridframe.llm.language import UNKNOWN, language_of, learn_languages
from gridframe.llm.packing import pack_documents
from gridframe.llm.pii import redacted
from gridframe.llm.simhash import group_near_duplicates
from gridframe.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and texts that no learned language explains best.

    The languages are learned from the documents' own ``lang``.  If none has one, all texts stay
    that have a letter.
    """
    model = learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "found")
    judged = docs.withColumn(found, language_of(spark, F.col("text"), model))
    return judged.where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= 0.5)).drop(found)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    found = free_name(docs, "copies")
    return group_copies(docs, docs.columns, found).where(f"{found}.kept").drop(found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    found = free_name(docs, "near")
    return group_near_duplicates(docs, docs.columns, found).where(f"{found}.first").drop(found)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars``, where present, follows the new text."""
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
