"""Secret detection and redaction.

Three regular expressions detect secrets by format. In addition, every constant assigned in a text
is scored by the sensitivity of the variable name and how much the value resembles a credential.
This catches short or unusual passwords, as well as those propagated through other variables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ebbwatch.llm.assignments import ASSIGNMENT_PREFILTER, Constant, find_assignments
from ebbwatch.llm.frames import configure_python_workers, text_or_empty

# Maps each kind to (pattern, capture group containing the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Word lists for scoring variable names: strong credential indicators, weak indicators, qualifiers
# that make "key" sensitive, and suffixes that indicate metadata rather than the credential itself.
_SENSITIVE_WORDS = frozenset(
    "apikey credential credentials pass passphrase passwd password pwd secret token".split()
)
_SUSPECT_WORDS = frozenset(
    "auth authorization bearer cookie dsn key salt signature".split()
)
_KEY_QUALIFIERS = frozenset(
    "access api auth client encryption master private signing".split()
)
_METADATA_WORDS = frozenset(
    "count dir env field file hint id label length name path policy prompt type url".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENSITIVE_SUFFIX_BOUNDARY = re.compile(
    r"(?<=.)(?=(?:key|passphrase|passwd|password|secret|token)$)"
)
_PLACEHOLDER = re.compile(
    r"\$?\{.*\}|\$[A-Z_]+|<.*>|%.*[%s]|(?i:your[-_ ].*|change_?me|example|placeholder|redacted)"
)
_IDENTIFIER_OR_NUMBER = re.compile(r"(?:[^\W\d]|[.!?:-])+|[\d.]+")
_SCAN_PREFILTER = ASSIGNMENT_PREFILTER + "|AKIA|[0-9a-f]{16}"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "name": pa.string(),
            "score": pa.float64(),
            "match_start": pa.int32(),
        }
    )
)


class Finding(NamedTuple):
    """A secret at code point offsets [`start`, `end`), and the name it is assigned to, if any.

    The full match spans `match_start` to `end`. For `assign` findings it begins at the keyword;
    for all other kinds it covers only the secret.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` array with the findings in each full text, sorted by start and then kind.

    A `literal` secret is assigned directly to a sensitive name; a `propagated` one reaches it
    through other variables. Null and empty texts have no findings. Rows are scanned independently,
    without a shuffle, so duplicate rows and empty input need no special handling. An existing
    `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", _findings_column(docs, min_score))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace secrets in `text` with `mask`, merging overlapping findings. Nulls are preserved."""

    def merge_finding(acc: Column, finding: Column) -> Column:
        preceding_text = col("text").substr(acc.end + 1, finding.start - acc.end)
        appended = array_append(acc.pieces, preceding_text)
        segments = when(finding.start >= acc.end, appended).otherwise(acc.pieces)
        return struct(
            segments.alias("pieces"), greatest(acc.end, finding.end).alias("end")
        )

    def join_segments(acc: Column) -> Column:
        return array_join(array_append(acc.pieces, substr("text", acc.end + 1)), mask)

    initial = struct(array().cast("array<string>").alias("pieces"), lit(0).alias("end"))
    redacted = aggregate(
        _findings_column(docs, min_score), initial, merge_finding, join_segments
    )
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def _findings_column(docs: DataFrame, min_score: float) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _SCAN_PREFILTER).to_pylist()
        findings = [
            find_secrets(text.as_py(), min_score) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask, strict=True)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    configure_python_workers(docs.sparkSession)
    return arrow_udf(scan, from_arrow_type(_FINDINGS_TYPE))(text_or_empty())


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Find the secrets in one text. Pattern matches are leftmost and non-overlapping per kind."""
    findings = [
        Finding(
            kind, *match.span(group), match[1] if group else None, 1.0, match.start()
        )
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    named_spans = {(secret.start, secret.end) for secret in findings if secret.name}
    findings += [
        f
        for f in _find_assigned_secrets(text, min_score)
        if (f.start, f.end) not in named_spans
    ]
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    """Yield one finding per literal that is part of a constant scoring at least `min_score`."""
    visited: set[Constant] = set()
    for assignment in find_assignments(text):
        sensitivity = name_sensitivity(assignment.name)
        score = sensitivity and round(
            sensitivity * _credential_score(text, assignment.value), 6
        )
        stack = [assignment.value] if score >= min_score else []
        while stack:
            constant = stack.pop()
            if constant not in visited:
                visited.add(constant)
                stack += constant.parts
                if constant.span:
                    start, end = constant.span
                    kind = "literal" if start >= assignment.start else "propagated"
                    yield Finding(kind, start, end, assignment.name, score, start)


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name like `signingKey` or `PGPASSWORD` suggests a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    subwords = {
        subword for word in words for subword in _SENSITIVE_SUFFIX_BOUNDARY.split(word)
    }
    if _SENSITIVE_WORDS & subwords or (
        "key" in subwords and _KEY_QUALIFIERS & subwords
    ):
        return 1.0
    return 0.6 if words[-1] in _SUSPECT_WORDS else 0.0


def _credential_score(text: str, value: Constant) -> float:
    """Score a possible credential from 0 to 1, favoring length, mixed characters and no spaces."""
    if value.length < 6 or len(value.characters) < 4:
        return 0.0
    if value.span:
        if _PLACEHOLDER.fullmatch(text, *value.span):
            return 0.0
        if not value.is_quoted and _IDENTIFIER_OR_NUMBER.fullmatch(text, *value.span):
            return 0.0
    non_separators = value.characters - set(" _")
    char_classes = {(c.islower(), c.isupper(), c.isdigit()) for c in non_separators}
    score = 0.35 + 0.15 * len(char_classes) + 0.2 * (value.length >= 16)
    return min(score - 0.3 * (" " in value.characters), 1.0)
