"""Detect and redact credentials: known formats by regex, unknown ones by randomness tests.

A long token is a candidate if its characters match a common key encoding. Statistical tests check
whether it could have been drawn at random from that encoding's alphabet. Their power grows with
token length, so the Benjamini-Hochberg procedure runs separately for each encoding and length band,
over the distinct candidates in the corpus. It classifies tokens as ordinary text while keeping the
expected fraction of real keys among them within the chosen false discovery rate.

The tests have too little power to rule out every short identifier, so the procedure runs again with
the null hypothesis that a candidate is an identifier as modelled by :mod:`.spelling`. The p-value
is the ratio of its likelihood as an identifier to its likelihood as a key (Wang and Ramdas, "False
discovery rate control with e-values", 2022). Candidates that appear random and are unlikely to be
identifiers are reported, which keeps the expected fraction of such identifiers among the findings
within the same rate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, desc, lit, struct, when

from floodpulse.llm.frames import replace_spans, sanitize_text
from floodpulse.llm.spelling import SpellingModel, count_letter_bigrams

REDACTED = "[REDACTED]"
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""

# Per known format: a regex whose capture group is the secret, and the secret's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(_ASSIGNMENT_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KNOWN_KINDS = tuple(_SECRET_PATTERNS)

# Key alphabets, smallest first, each split into character classes.
_ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

_MIN_TOKEN_LENGTH = 20
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}")
_TOKEN_PART = re.compile(rf"[A-Za-z0-9]{{{_MIN_TOKEN_LENGTH},}}")
# Plain words and numbers lack these transitions between digits, uppercase and lowercase letters.
_CLASS_CHANGE = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")
_MIN_CLASS_CHANGES = 2

# P-values are bucketed on a log scale with this many steps per power of ten, down to the minimum.
_STEPS_PER_DECADE = 10
_MIN_P_VALUE = 1e-20

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Minimum evidence needed to reject a null hypothesis, keyed by encoding and length band.
Cutoffs = Mapping[tuple[str, int], int]


class Candidate(NamedTuple):
    """A tested token. ``evidence`` against randomness is its bucketed ``-log10(p)``."""

    start: int
    end: int
    encoding: str
    band: int
    evidence: int


class Finding(NamedTuple):
    """A span to report. The secret itself begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


class ScanThresholds(NamedTuple):
    """Cutoffs to reject the randomness (``clearing``) and identifier (``alarming``) hypotheses."""

    spelling: SpellingModel
    clearing: Cutoffs
    alarming: Cutoffs

    def reports(self, token: str, candidate: Candidate) -> bool:
        """Return whether a candidate should be reported as a key."""
        family = candidate.encoding, candidate.band
        if candidate.evidence >= self.clearing.get(family, math.inf):
            return False
        return oddness(token, candidate.encoding, self.spelling) >= self.alarming.get(
            family, math.inf
        )


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan each row's full text for secrets and return ``doc_id`` and ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. The kinds are
    ``assign`` (a password, secret, token or API key assigned a value of 6 or more characters,
    including its name), ``access`` (``AKIA`` followed by 16 or more uppercase letters or digits),
    ``hex`` (24 or more lowercase hex digits) and ``random`` (a candidate that passes the randomness
    tests, is unlikely to be an identifier, and is not contained in another span). Spans are sorted
    by start, then by kind in the order above.

    Null or empty text has no spans. Duplicate rows and null ids are preserved, and duplicate tokens
    count once towards the cutoffs. Text is never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    thresholds = fit_scan_thresholds(documents, false_discovery_rate)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for index, text in _prefilter_texts(texts):
            spans[index] = [finding[:3] for finding in find_secrets(text, thresholds)]
        return pa.array(spans, _SPANS_TYPE)

    return documents.select("doc_id", find_spans(sanitize_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace every secret that :func:`scan_secrets` finds with ``[REDACTED]``.

    In an assignment, only the value is redacted. All rows and other columns are preserved, null
    text stays null, and ``n_chars``, if present, is recomputed where the text changed.
    """
    thresholds = fit_scan_thresholds(documents, false_discovery_rate)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for index, text in _prefilter_texts(texts):
            if spans := [
                (f.secret_start, f.end) for f in find_secrets(text, thresholds)
            ]:
                redacted[index] = replace_spans(text, spans, REDACTED)
        return pa.array(redacted, pa.string())

    updates: dict[str, Column] = {
        "text": F.col("redacted"),
        "n_chars": F.length("redacted"),
    }
    row = F.col("row")
    for name in updates.keys() & set(documents.columns):
        row = row.withField(name, coalesce(updates[name], F.col("row")[name]))
    scanned = documents.select(struct("*"), redact_or_null(sanitize_text())).toDF(
        "row", "redacted"
    )
    return scanned.select(row.alias("row")).select("row.*")


def fit_scan_thresholds(
    documents: DataFrame, false_discovery_rate: float
) -> ScanThresholds:
    """Run Benjamini-Hochberg over the corpus's distinct candidates, by encoding and length band.

    There are 8 encodings, at most 32 bands and 201 buckets per evidence score, which bounds the
    size of the window partitions and the result. Only token hashes are shuffled, never raw tokens.
    """
    spelling = SpellingModel(count_letter_bigrams(documents))
    group_cols = ["encoding", "band", "evidence", "oddness"]

    def score_candidate(token: str, candidate: Candidate) -> tuple:
        digest = xxhash.xxh3_64_digest(token.encode())
        return digest, *candidate[2:], oddness(token, candidate.encoding, spelling)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                score_candidate(text[candidate.start : candidate.end], candidate)
                for _, text in _prefilter_texts(batch["text"])
                for candidate in find_candidates(text)
            }
            if rows:
                yield pa.record_batch(
                    [pa.array(col) for col in zip(*rows)], ["token", *group_cols]
                )

    schema = "token binary, encoding string, band long, evidence long, oddness long"
    tokens = (
        documents.select(sanitize_text()).mapInArrow(score_batches, schema).distinct()
    )
    counts = tokens.groupBy(*group_cols).count()
    counts = _with_cutoff(counts, "evidence", "clearing", false_discovery_rate)
    # Non-random tokens still count towards the number of tests, but must not be reported.
    is_non_random = F.col("evidence") >= F.col("clearing")
    counts = counts.withColumn(
        "oddness", when(is_non_random, 0).otherwise(F.col("oddness"))
    )
    counts = _with_cutoff(counts, "oddness", "alarming", false_discovery_rate)
    cutoff_rows = (
        counts.select("encoding", "band", "clearing", "alarming").distinct().collect()
    )
    randomness_cutoffs, identifier_cutoffs = (
        {
            (row.encoding, row.band): row[name]
            for row in cutoff_rows
            if row[name] is not None
        }
        for name in ("clearing", "alarming")
    )
    return ScanThresholds(spelling, randomness_cutoffs, identifier_cutoffs)


def _with_cutoff(
    counts: DataFrame, score_col: str, cutoff_col: str, fdr: float
) -> DataFrame:
    """Add the lowest score Benjamini-Hochberg rejects per encoding and band, or null if none."""
    window = Window.partitionBy("encoding", "band")
    rank = F.sum("count").over(window.orderBy(desc(score_col)))
    p_value = F.pow(lit(10), -F.col(score_col) / _STEPS_PER_DECADE)
    rejected = when(
        p_value <= fdr * rank / F.sum("count").over(window), F.col(score_col)
    )
    return counts.withColumn(cutoff_col, rejected).withColumn(
        cutoff_col, F.min(cutoff_col).over(window)
    )


def find_secrets(text: str, thresholds: ScanThresholds) -> list[Finding]:
    """Return the secrets in one text, ordered as described in :func:`scan_secrets`."""
    pattern_findings = [
        Finding(kind, match.start(), match.end(), match.start(1))
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    random_findings = [
        Finding(RANDOM_KIND, candidate.start, candidate.end, candidate.start)
        for candidate in find_candidates(text)
        if thresholds.reports(text[candidate.start : candidate.end], candidate)
    ]
    findings, max_end = [], 0
    for finding in sorted(
        pattern_findings + random_findings, key=lambda finding: finding.start
    ):
        if finding.kind != RANDOM_KIND or finding.end > max_end:
            findings.append(finding)
            max_end = max(max_end, finding.end)
    return findings


def find_candidates(text: str) -> Iterator[Candidate]:
    """Test each long token, and then its long parts, since keys often follow a prefix or path."""
    for token in _TOKEN.finditer(text):
        part_spans = (part.span() for part in _TOKEN_PART.finditer(text, *token.span()))
        for start, end in dict.fromkeys([token.span(), *part_spans]):
            if encoding := infer_encoding(text[start:end]):
                p_value = max(
                    randomness_p_value(text[start:end], encoding), _MIN_P_VALUE
                )
                evidence = int(-math.log10(p_value) * _STEPS_PER_DECADE)
                yield Candidate(
                    start, end, encoding, (end - start).bit_length(), evidence
                )


def oddness(token: str, encoding: str, spelling: SpellingModel) -> int:
    """Return the bucketed log-likelihood ratio of a token being a key versus an identifier."""
    key_log_prob = -len(token) * math.log(sum(map(len, _ENCODINGS[encoding])))
    log10_ratio = (key_log_prob - spelling.log_chance(token)) / math.log(10)
    return int(min(max(log10_ratio, 0), -math.log10(_MIN_P_VALUE)) * _STEPS_PER_DECADE)


def infer_encoding(token: str) -> str | None:
    """Return the narrowest matching encoding, or ``None`` for words, numbers or mixed alphabets."""
    if len(_CLASS_CHANGE.findall(token)) < _MIN_CLASS_CHANGES:
        return None
    chars = set(token)
    return next(
        (
            name
            for name, classes in _ENCODINGS.items()
            if chars <= set("".join(classes))
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that a token is uniformly random.

    Runs four tests: chi-squared uniformity tests over the alphabet and over its character classes,
    a runs test on the alphabet's lower and upper halves, and a serial correlation test.
    The smallest p-value is Bonferroni-corrected.
    """
    classes = _ENCODINGS[encoding]
    alphabet = "".join(classes)
    counts = Counter(token)
    length = len(token)
    size = len(alphabet)
    centred = {symbol: index - (size - 1) / 2 for index, symbol in enumerate(alphabet)}
    products = [centred[left] * centred[right] for left, right in pairwise(token)]
    sign_changes = sum(product < 0 for product in products)
    p_values = (
        _chi_squared_p([(counts[symbol], length / size) for symbol in alphabet]),
        _chi_squared_p(
            [(sum(counts[s] for s in c), length * len(c) / size) for c in classes]
        ),
        _two_sided_p((2 * sign_changes - len(products)) / math.sqrt(len(products))),
        _two_sided_p(sum(products) / ((size**2 - 1) / 12) / math.sqrt(len(products))),
    )
    return min(1.0, len(p_values) * min(p_values))


def _chi_squared_p(cells: list[tuple[int, float]]) -> float:
    """Approximate the upper-tail p-value for (observed, expected) counts with Wilson-Hilferty."""
    dof = len(cells) - 1
    statistic = sum(
        (observed - expected) ** 2 / expected for observed, expected in cells
    )
    variance = 2 / (9 * dof)
    z = ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def _two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts with an assignment or long token; no others can match."""
    may_contain_secret = pc.match_substring_regex(
        texts, f"{_ASSIGNMENT_PATTERN}|{_TOKEN.pattern}"
    )
    for index in pc.indices_nonzero(may_contain_secret).to_pylist():
        yield index, texts[index].as_py()
