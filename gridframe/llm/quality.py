"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Every rule is one number per document, larger meaning worse (the share of symbols, of repeated
lines, ...), and rejects the documents above a cutoff.  Cutoffs are chosen on labelled
documents, per group, from a fixed grid: an exact binomial test must show that a cutoff rejects
less than ``max_false_reject / rules`` of the good documents, at level ``error / (groups * rules)``
(Bonferroni).  Cutoffs are tested from the loosest on, up to the first that fails, so their number
costs no certainty.  The last one that passes is used.  With probability ``1 - error``, no group
then loses more than ``max_false_reject`` of its good documents.

A stratum with enough good documents to prove a cutoff is a group of its own.  All others share
the cutoffs proven on their pooled documents, or on those of all strata if the pool is too small
as well; the guarantee then holds for the pool, not for each stratum in it.  Strata without labels
use the same cutoffs.  Rules are off only if all labels together prove nothing.

Defined cases: null and empty texts have no words, so the base check fails them.  A null stratum
is a stratum of its own.  A document counts as good if every label it has says so; labels without
an id or a value are ignored.  Equal rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridframe.llm.common import documents, staged
from gridframe.sources.tables import read_table

FEATURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper"]
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))

# Shares are compared with cutoffs from 0.1 % to 100 %, each a sixth above the one before.
CUTOFFS = [round(0.001 * (7 / 6) ** i, 6) for i in range(45)]


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    window = ids[:n]
    for k in range(1, width):
        window = window * len(numbers) + ids[k : k + n]
        if k < width - 1 and len(numbers) > 1_000_000:
            window = np.unique(window, return_inverse=True)[1]
    _, inverse, counts = np.unique(window, return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + n] |= twice
    return int(covered.sum())


def features_of(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    blanks = len(raw) - len(raw.translate(None, BLANKS))
    return (
        len(words),
        len(text or "") - blanks,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(raw) - len(raw.translate(None, UPPER)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in FEATURES]))
def text_features(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([features_of(text) for text in batch], columns=FEATURES, dtype="int64")


def rules() -> dict[str, Column]:
    """The rules, by name: shares from 0 to 1, larger meaning worse."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term down."""
    if k >= n:
        return 1.0
    if k >= n * p:
        return 1.0  # at least about a half: never small enough to prove anything
    log_term = (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    term = total = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return min(1.0, math.exp(log_term) * total)


def smallest_safe_cutoff(counts: np.ndarray, max_rate: float, level: float) -> float | None:
    """``counts[i]``: good documents whose value lies above exactly ``i`` cutoffs of the grid."""
    above = counts[::-1].cumsum()[::-1]
    safe = None
    for i in reversed(range(len(CUTOFFS))):
        if binomial_tail(int(above[i + 1]), int(above[0]), max_rate) > level:
            break
        safe = CUTOFFS[i]
    return safe


def documents_needed(max_rate: float, level: float) -> float:
    """Good documents that prove a cutoff if it rejects none of them."""
    return math.log(level) / math.log1p(-max_rate) if max_rate > 0 else math.inf


def safe_cutoffs(good: DataFrame, max_false_reject: float, error: float) -> tuple[DataFrame, dict[str, float]]:
    """Cutoffs by rule: one row per stratum with cutoffs of its own, and those of all other strata.

    ``good`` has ``stratum`` and one column per rule.  What reaches Python is a histogram of at
    most ``len(CUTOFFS) + 1`` rows per group and rule.
    """
    names = [name for name in good.columns if name != "stratum"]
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    histogram = staged(
        good.select("stratum", F.explode(F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])).alias("rule", "value"))
        .withColumn("above", F.size(F.filter(grid, lambda cutoff: cutoff < F.col("value"))))
        .groupBy("stratum", "rule", "above")
        .agg(F.count("*").alias("n")),
        "quality-histogram",
    )
    # Groups are formed by their sizes alone, so the tests stay independent of the choice.
    max_rate = max_false_reject / len(names)
    sizes = histogram.where(F.col("rule") == names[0]).groupBy("stratum").agg(F.sum("n").alias("size"))
    groups = 1 + sizes.where(F.col("size") >= documents_needed(max_rate, error / (2 * len(names)))).count()
    level = error / (groups * len(names))
    needed = documents_needed(max_rate, level)

    def cutoff_of(rows: pd.DataFrame) -> float | None:
        counts = np.zeros(len(CUTOFFS) + 1, np.int64)
        counts[rows["above"]] = rows["n"]
        return smallest_safe_cutoff(counts, max_rate, level)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"stratum": rows["stratum"][:1], "rule": rows["rule"][:1], "cutoff": [cutoff_of(rows)]})

    large = sizes.where(F.col("size") >= needed).select("stratum")
    own = (
        histogram.join(large, "stratum", "left_semi")
        .groupBy("stratum", "rule")
        .applyInPandas(choose, "stratum string, rule string, cutoff double")
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff")))).alias("cutoffs"))
    )
    small = sizes.where(F.col("size") < needed).agg(F.sum("size")).first()[0] or 0
    pool = histogram.join(large, "stratum", "left_anti") if small >= needed else histogram
    pooled = pool.groupBy("rule", "above").agg(F.sum("n").alias("n")).toPandas()
    shared = {rule: cutoff_of(rows) for rule, rows in pooled.groupby("rule")}
    return own, {rule: cutoff for rule, cutoff in shared.items() if cutoff is not None}


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_reject: float = 0.02,
    error: float = 0.05,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the rules that reject it.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good documents).
    """
    measured = staged(
        docs.select(
            "doc_id",
            F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
            text_features(F.col("text")).alias("f"),
        ).select("doc_id", "stratum", "f.*"),
        "quality-features",
    )
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    good_ids = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    good = measured.where(~base_failed).join(good_ids, "doc_id", "left_semi")
    cutoffs, shared = safe_cutoffs(
        good.select("stratum", *[value.alias(name) for name, value in rules().items()]), max_false_reject, error
    )
    cutoff = lambda name: F.when(F.col("cutoffs").isNull(), F.lit(shared.get(name)).cast("double")).otherwise(
        F.try_element_at("cutoffs", F.lit(name))
    )
    broken = F.array_compact(F.array(*[F.when(value > cutoff(name), F.lit(name)) for name, value in rules().items()]))
    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "broken_rules",
        )
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return judge_quality(documents(spark, root), read_table(spark, root, "labels"))
