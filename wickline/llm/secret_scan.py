"""Credential detection and redaction using known patterns and a compression-based novelty score.

Identifiers and placeholders consist of words found in the surrounding text or in common identifiers, so a
compressor primed with both encodes them in a few bytes. A randomly generated key contains no such words.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from wickline.llm.texts import (
    TextArray,
    temp_column_name,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)

# Known secret formats, as (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = [*SECRET_PATTERNS, "novel"]

# Marks a context as sensitive: a credential keyword or the userinfo part of a URL.
SENSITIVE_KEYWORD_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|://\w+:)"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
MIN_CANDIDATE_CHARS = 16
MAX_KEYWORD_DISTANCE = 40
CONTEXT_CHARS = 1_000
MIN_NOVELTY = 0.85

# A sensitive keyword inside a candidate, either in a short name followed by a separator or as a prefix.
EMBEDDED_KEYWORD_PATTERN = rf"(?<![A-Za-z0-9+])[A-Za-z]{{0,16}}{SENSITIVE_KEYWORD_PATTERN}(?:[a-z]{{0,10}}|[A-Z]{{0,10}})\d?[_./-]+|^{SENSITIVE_KEYWORD_PATTERN}"

# Header fields between the BEGIN line of a PEM block and the key material.
PEM_HEADERS_PATTERN = r"PRIVATE KEY(?: BLOCK)?-----(?:\s+[\w-]+: .*)+"

# Line separator in a key block: a literal or escaped newline with optional indentation and quoting. The letter of an
# escape sequence is parsed as part of the next line. The last line of a block may be too short to be a candidate.
LINE_SEPARATOR_PATTERN = r"""(?:[ \t\r"',+]|\\[rn]?)*(?:\n[ \t"'#>*]*|\\)"""
PEM_LAST_LINE_PATTERN = rf"{LINE_SEPARATOR_PATTERN}([A-Za-z0-9+/]{{1,15}}={{0,2}}){LINE_SEPARATOR_PATTERN}n?(?:-----END|=[A-Za-z0-9+/]{{4}})"

# Compressed bytes per character for random hex, the lowest-entropy kind of random string.
MIN_RANDOM_BYTES = 0.5

# Words commonly used in identifiers and placeholders.
COMMON_IDENTIFIER_WORDS = """
    access account address admin application authentication authorization bearer bucket cache callback certificate
    change client config configuration connection content context cookie create credentials current database default
    development dummy encryption endpoint environment example expiration factory field file from generate goes handler
    header here identifier index insert internal length local manager message method name number object options
    parameter password path placeholder primary private production project provider public refresh replace request
    resource response sample secret security server service session settings signature signing storage store string
    system test timeout token type update user username validate value variable version with your
""".split()

# Prepended before compression. Otherwise a short input would be stored uncompressed and its size would be meaningless.
COMPRESSION_PREFIX = "".join(reversed(COMMON_IDENTIFIER_WORDS)).encode() + b"\n"

# One word of an identifier. It is shorter than any candidate, so a widely duplicated secret can't enter the vocabulary.
IDENTIFIER_WORD_PATTERN = r"(?:[A-Z]|(?<![A-Za-z]))[a-z]{4,12}(?![a-z])"

SPANS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, value_start: long, novelty: double>>"


class SecretSpan(NamedTuple):
    """A detected secret as a half-open range of code points. The secret value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


def top_identifier_words(documents: DataFrame, limit: int = 1_000) -> list[str]:
    """Return the top `limit` identifier words by document frequency in sensitive documents, with ties alphabetical."""
    words = array_distinct(
        regexp_extract_all(sanitized_text(), lit(IDENTIFIER_WORD_PATTERN), 0)
    )
    is_sensitive = make_text_udf(
        lambda texts: [_regex_match_mask(texts, SENSITIVE_KEYWORD_PATTERN)],
        "found boolean",
    )(sanitized_text())["found"]
    words_df = (
        documents.select("text")
        .filter(is_sensitive)
        .select(explode(words).alias("word"))
    )
    counts_df = words_df.groupBy(lower("word").alias("word")).count()
    return [row.word for row in counts_df.orderBy(desc("count"), "word").take(limit)]


def find_secrets(
    documents: DataFrame,
    vocabulary: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a `secrets` column with each text's findings, sorted by start and then by kind in `SECRET_KINDS` order.

    Spans of different kinds may overlap. A `novel` secret is a string of 16 or more characters that closely follows a
    sensitive keyword and increases the compressed size of its context by at least `min_novelty` times as much as a
    random string of the same characters would. The keyword may be a prefix of the string or part of the same URL, and
    it applies to all consecutive lines of such strings. `vocabulary` extends the compression dictionary. Null or empty
    text has no findings. Each row is scanned independently and in full. Other columns pass through unless overwritten.
    """
    scanner = SecretScanner(vocabulary, min_novelty)

    def scan_batch(texts: TextArray) -> list:
        spans_by_index = {index: spans for index, _, spans in scanner.scan(texts)}
        return [[spans_by_index.get(index, []) for index in range(len(texts))]]

    return with_struct_fields(
        documents, make_text_udf(scan_batch, SPANS_SCHEMA)(sanitized_text())
    )


def redact_secrets(
    documents: DataFrame,
    vocabulary: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret that `find_secrets` reports with `mask`.

    Overlapping secrets share one mask, and the name in an assignment is preserved. Null and clean texts are unchanged.
    """
    scanner = SecretScanner(vocabulary, min_novelty)

    def redact_batch(texts: TextArray) -> list:
        redacted_by_index = {
            index: _mask_spans(text, spans, mask)
            for index, text, spans in scanner.scan(texts)
            if spans
        }
        return [[redacted_by_index.get(index) for index in range(len(texts))]]

    temp_col = temp_column_name()
    scanned_df = documents.withColumn(
        temp_col, make_text_udf(redact_batch, "text string")(sanitized_text())
    )
    return scanned_df.withColumn("text", coalesce(col(temp_col)["text"], "text")).drop(
        temp_col
    )


class SecretScanner:
    """Detects secret spans in batches of text."""

    def __init__(self, vocabulary: Sequence[str], min_novelty: float):
        # Matches near the end of the dictionary are cheapest to encode, so the most common words go last.
        self._dictionary = _normalize_identifier_style(
            " ".join([*reversed(vocabulary), *COMMON_IDENTIFIER_WORDS])
        )
        self._min_novelty = min_novelty
        self._compressor = None

    def scan(self, texts: TextArray) -> Iterator[tuple[int, str, list[SecretSpan]]]:
        """Yield (index, text, spans) for each text that matches a sensitive keyword or secret pattern."""
        arrow_texts = texts.to_arrow()
        prefilter_pattern = "|".join(
            [
                SENSITIVE_KEYWORD_PATTERN,
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            ]
        )
        for index in np.flatnonzero(
            _regex_match_mask(texts, prefilter_pattern)
        ).tolist():
            text = arrow_texts[index].as_py().decode()
            spans = [*_find_pattern_spans(text), *self._novel_spans(text)]
            yield index, text, sorted(
                spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
            )

    def _novel_spans(self, text: str) -> Iterator[SecretSpan]:
        keyword_matches = (
            match
            for pattern in (SENSITIVE_KEYWORD_PATTERN, PEM_HEADERS_PATTERN)
            for match in re.finditer(pattern, text, re.ASCII)
        )
        keyword_ends = sorted(match.end() for match in keyword_matches)
        separator_regex = re.compile(LINE_SEPARATOR_PATTERN)
        last_line_regex = re.compile(PEM_LAST_LINE_PATTERN)
        prev_sensitive_end = None
        for start, end in _find_candidates(text):
            num_preceding = bisect_right(keyword_ends, start)
            is_near_keyword = (
                num_preceding > 0
                and start - keyword_ends[num_preceding - 1] <= MAX_KEYWORD_DISTANCE
            )
            is_continuation = (
                prev_sensitive_end is not None
                and separator_regex.fullmatch(text, prev_sensitive_end, start)
            )
            starts = [start] if is_near_keyword or is_continuation else []
            starts += [
                start + match.end()
                for match in re.finditer(
                    EMBEDDED_KEYWORD_PATTERN, text[start:end], re.ASCII
                )
            ]
            prev_sensitive_end = end if starts else None
            # Each additional keyword starts its own segment, which keeps the cost linear on a long sequence of names.
            segments = dict.fromkeys(
                [
                    *((segment_start, end) for segment_start in starts[:2]),
                    *pairwise([*starts, end]),
                ]
            )
            if span := next(
                filter(
                    None, (self._novel_span(text, *segment) for segment in segments)
                ),
                None,
            ):
                yield span
                if last_line_match := last_line_regex.match(text, end):
                    yield SecretSpan(
                        "novel",
                        *last_line_match.span(1),
                        last_line_match.start(1),
                        span.novelty,
                    )

    def _novel_span(self, text: str, start: int, end: int) -> SecretSpan | None:
        candidate = text[start:end]
        if len(candidate) < MIN_CANDIDATE_CHARS:
            return None
        context = (
            text[end : end + CONTEXT_CHARS]
            + text[max(start - CONTEXT_CHARS, 0) : start]
        )
        # Remove other occurrences from the context so that a repeated secret doesn't lower its own novelty.
        novelty = self._novelty(candidate, context.replace(candidate, ""))
        return (
            SecretSpan("novel", start, end, start, novelty)
            if novelty >= self._min_novelty
            else None
        )

    def _novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes the candidate adds, relative to its reverse, which contains no known words."""
        context_size, forward_size, reversed_size = (
            self._compressed_size(context + suffix)
            for suffix in ("", candidate, candidate[::-1])
        )
        return (forward_size - context_size) / max(
            reversed_size - context_size, MIN_RANDOM_BYTES * len(candidate)
        )

    def _compressed_size(self, text: str) -> int:
        if self._compressor is None:
            dictionary = zstandard.ZstdCompressionDict(
                self._dictionary, zstandard.DICT_TYPE_RAWCONTENT
            )
            self._compressor = zstandard.ZstdCompressor(
                level=19, dict_data=dictionary, write_content_size=False
            )
        return len(
            self._compressor.compress(
                COMPRESSION_PREFIX + _normalize_identifier_style(text)
            )
        )


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each potential key. In a URL, each path segment is a separate candidate."""
    for match in re.finditer(CANDIDATE_PATTERN, text):
        if match[0].startswith("//") and (
            text.endswith(":", 0, match.start()) or "." in match[0]
        ):
            for segment in re.finditer(
                rf"(?<=/)[^/]{{{MIN_CANDIDATE_CHARS},}}", match[0][2:]
            ):
                yield match.start() + 2 + segment.start(), match.start() + 2 + segment.end()
        else:
            yield match.span()


def _normalize_identifier_style(text: str) -> bytes:
    """Lowercase the text and strip underscores and hyphens, so that `ACCESS_TOKEN` matches `accessToken`."""
    return text.encode().lower().translate(None, b"_-")


def _regex_match_mask(texts: TextArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts.to_arrow(), pattern).to_numpy(
        zero_copy_only=False
    )


def _find_pattern_spans(text: str) -> Iterator[SecretSpan]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield SecretSpan(kind, *match.span(), match.start(1))


def _mask_spans(text: str, spans: list[SecretSpan], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
