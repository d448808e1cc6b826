"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern and a score.  Card numbers must pass the Luhn check and bank account
numbers (IBAN) the mod-97 check; network addresses and phone numbers must have parts and digits
in range.  Words near a span that speak of its kind raise its score.  Emails, network addresses,
cards and phones that pass their check are always reported; account numbers, identity numbers and
secrets only from ``MIN_SCORE`` on.

Offsets count code points, the end is exclusive.  Matches of one kind never overlap, those of
different kinds can.  Defined cases: null and empty texts have no spans; equal rows get equal
results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from gridframe.llm.common import documents

KINDS = ["email", "ip", "card", "phone", "iban", "identity", "secret"]
ALWAYS = KINDS[:4]
MIN_SCORE = 0.6
NEARBY = 40

# An email's domain; its name part is read backwards from the @, so that long runs of letters
# without an @ are passed over only once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NAME_END = re.compile(r"[A-Za-z0-9._%+-]")

# Pattern, score without context, and words that speak of the kind.
PATTERNS = {
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", 0.7, "ip|address|host|server"),
    "card": (r"[0-9](?:[ -]?[0-9])++", 0.8, "card|visa|credit|carte|karte|tarjeta"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", 0.8, "iban|account|bank|konto"),
    "identity": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social|security|identity|passport"),
    "secret": (r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{32,}(?![A-Za-z0-9])", 0.3, "token|secret|password|passwd|api_key|apikey|key"),
}
COMPILED = {kind: (re.compile(p), score, re.compile(rf"(?i)(?<![a-z])(?:{words})(?![a-z])")) for kind, (p, score, words) in PATTERNS.items()}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Check an international account number, which has 15 characters at least."""
    return len(account) >= 15 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def confirmed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        digits = found.replace(" ", "").replace("-", "")
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 10 <= sum(c.isdigit() for c in found) <= 15
    if kind == "iban":
        return mod_97(found.replace(" ", ""))
    if kind == "secret":
        return any(c.isdigit() for c in found) and any(c.isalpha() for c in found)
    return True


def confirmed_part(kind: str, found: str) -> str:
    """The found text if it is confirmed, else nothing.

    Words in capitals after an account number look like more of it, so shorter ends are tried too.
    """
    while found and not confirmed(kind, found):
        found = found.rpartition(" ")[0] if kind == "iban" else ""
    return found


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > last and NAME_END.match(text, start - 1):
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans as (kind, start, end, score), by start and then in the order of ``KINDS``."""
    if not text:
        return []
    spans = [("email", start, end, 0.9) for start, end in emails(text)]
    for kind, (pattern, score, context) in COMPILED.items():
        for match in pattern.finditer(text):
            if found := confirmed_part(kind, match.group()):
                start, end = match.start(), match.start() + len(found)
                near = context.search(text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY])
                total = round(min(1.0, score + 0.3 * bool(near)), 2)
                if kind in ALWAYS or total >= MIN_SCORE:
                    spans.append((kind, start, end, total))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans are one."""
    parts, last = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= last:
            parts += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join(parts) + text[last:] if parts else text


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])


@F.udf(ArrayType(SPAN), useArrow=True)
def personal_spans(text):
    return find_spans(text)


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data of every stored document, with counts of the basic kinds."""
    found = documents(spark, root).select("doc_id", personal_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("found", lambda s: s["kind"].isin(ALWAYS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in ALWAYS],
        F.sha2(span_list(basic), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )
