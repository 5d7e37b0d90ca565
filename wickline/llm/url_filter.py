"""URL filtering by site rules and glob patterns, all matched at once by a bit-parallel automaton.

The automaton is Shift-And with self-loops for wildcards (Navarro and Raffinot, Flexible Pattern Matching in Strings).
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    translate,
    url_decode,
    when,
)

from wickline.llm.texts import TextArray, make_text_udf, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, adult, pharmacy, spam and advertising hosts, and extensions of executable files.
BLOCKED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx pills viagra spam ads adserver".split()
)
BLOCKED_FILE_EXTENSIONS = "apk bat dmg exe msi scr".split()

BLOCKED_GLOBS = (
    *(
        f"{prefix}{word}[.-]*/**"
        for word in BLOCKED_HOST_WORDS
        for prefix in ("", "*[.-]")
    ),
    *(
        f"*/**.{extension}{query}"
        for extension in BLOCKED_FILE_EXTENSIONS
        for query in ("", r"\?**")
    ),
)

GLOB_ELEMENT_PATTERN = re.compile(rb"\*\*|\\.|\[[^]]+]|.", re.DOTALL)
CHAR_CLASS_MEMBER_PATTERN = re.compile(rb"(.)(?:-(.))?", re.DOTALL)
URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"

# Budget of 64-bit state words for one pass of the automaton, summed over all URLs in the pass.
STATE_WORDS = 1 << 16


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.com/de/`."""
        return self.host + self.path


class GlobAutomaton:
    """Matches any number of globs using one state bit vector, which may span multiple machine words.

    `**` matches any bytes, `*` any bytes except `/`, and `?` one byte except `/`. `[a-f_]` matches one of the listed
    bytes or ranges, and `[!a-f_]` any other byte except `/`. Outside brackets, a backslash escapes the next character.
    A glob must match the whole text.
    """

    def __init__(self, globs: Sequence[str]):
        match_none = np.zeros(256, bool)
        match_any = np.ones(256, bool)
        match_non_slash = _accepted_bytes(b"?")
        transition_masks = []
        self_loop_masks = []
        start_states = []
        accept_states = []
        for glob in globs:
            # A start state has no incoming transitions, so no bit can shift in from the previous glob.
            start_states.append(len(transition_masks))
            transition_masks.append(match_none)
            self_loop_masks.append(match_none)
            for element in GLOB_ELEMENT_PATTERN.findall(glob.encode()):
                if element in (b"*", b"**"):
                    self_loop_masks[-1] = self_loop_masks[-1] | (
                        match_non_slash if element == b"*" else match_any
                    )
                else:
                    transition_masks.append(_accepted_bytes(element))
                    self_loop_masks.append(match_none)
            accept_states.append(len(transition_masks) - 1)
        self._enters, self._stays = (
            _pack_bits(np.reshape(masks, (-1, 256)).T)
            for masks in (transition_masks, self_loop_masks)
        )
        self._initial = _pack_bits(
            np.isin(np.arange(len(transition_masks)), start_states)[None]
        )
        self._lasts = np.array(accept_states, np.int64)

    def first_match(self, texts: TextArray) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        lengths = np.diff(texts.offsets)
        longest_first = np.argsort(-lengths)
        match_indices = np.empty(len(texts), np.int64)
        num_passes = 1 + len(texts) * self._initial.size // STATE_WORDS
        for text_indices in np.array_split(longest_first, num_passes):
            states = self._final_states(
                texts.data, texts.offsets[text_indices], lengths[text_indices]
            )
            accepted = np.unpackbits(states.view(np.uint8), axis=1, bitorder="little")[
                :, self._lasts
            ]
            match_indices[text_indices] = np.pad(
                accepted, [(0, 0), (0, 1)], constant_values=1
            ).argmax(axis=1)
        return match_indices

    def _final_states(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        states = np.repeat(self._initial, len(starts), axis=0)
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths.max(initial=0))
        )
        for position, num_active in enumerate(active_counts):
            active_states = states[:num_active]
            input_bytes = data[starts[:num_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self._stays[input_bytes]
            active_states |= shifted & self._enters[input_bytes]
        return states


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocked_globs: Sequence[str] = BLOCKED_GLOBS,
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching site `rule`, a `verdict` and the deciding `glob`.

    A matching site rule takes precedence. Otherwise the canonical URL is matched against the rules, so that a port,
    percent-encoding or `..` cannot bypass one, and then against `blocked_globs`; `glob` records the matched pattern.
    Unmatched URLs are allowed, as are URLs that are null or lack `://`, which get an empty host and path. Ties between
    rules of equal length go to the first listed. Rows are independent. Other columns pass through unless overwritten.
    """
    site_globs = [
        (subdomain_prefix + re.sub(r"[*?\[\\]", r"\\\g<0>", rule.name) + "**", rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for subdomain_prefix in ("", "*.")
    ]
    globs = [*(glob for glob, _ in site_globs), *blocked_globs]
    verdicts = [
        *(rule.verdict for _, rule in site_globs),
        *[BLOCK] * len(blocked_globs),
        ALLOW,
    ]
    rule_names = [rule.name for _, rule in site_globs]
    site_matcher = GlobAutomaton(globs[: len(rule_names)])
    combined_matcher = GlobAutomaton(globs)

    def match_site_rules(texts: TextArray) -> list[np.ndarray]:
        match_indices = site_matcher.first_match(texts)
        return [
            np.array([*column[: len(rule_names)], None], object)[match_indices]
            for column in (rule_names, verdicts)
        ]

    def match_globs(texts: TextArray) -> list[np.ndarray]:
        match_indices = combined_matcher.first_match(texts)
        return [
            np.array(column, object)[match_indices]
            for column in ([*globs, None], verdicts)
        ]

    url = coalesce(col("url").cast("string"), lit(""))
    authority, path, query = (
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(
        authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    matched_df = pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": make_text_udf(match_site_rules, "name string, verdict string")(
                concat("host", "path")
            ),
            "verdict": make_text_udf(match_globs, "glob string, verdict string")(
                _canonicalize_url(col("host"), col("path"), query)
            ),
        }
    )
    decision = struct(
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", "verdict.verdict").alias("verdict"),
        when(col("rule.name").isNull(), col("verdict.glob")).alias("glob"),
    )
    return with_struct_fields(matched_df, decision)


def _canonicalize_url(host: Column, path: Column, query: Column) -> Column:
    """Lowercase the URL, strip userinfo, port and trailing host dot, and percent-decode and normalise the path."""
    hostname = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    # Escape stray percent signs, since a single one would make decoding fail for the whole path.
    escaped_path = replace(
        regexp_replace(path, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    absolute_path = regexp_replace(
        concat(lit("/"), url_decode(escaped_path)), "//+", "/"
    )
    return lower(concat(hostname, _remove_dot_segments(absolute_path), query))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` in an absolute path as in RFC 3986, never going above the root."""

    def apply_segment(resolved: Column, segment: Column) -> Column:
        dot_cases = when(
            segment == "..", regexp_replace(resolved, r"/[^/]*+\z", "")
        ).when(segment == ".", resolved)
        return dot_cases.otherwise(concat(resolved, lit("/"), segment))

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def _accepted_bytes(element: bytes) -> np.ndarray:
    """Return a mask of the byte values that a single-byte glob element matches."""
    byte_values = np.arange(256)
    if len(element) <= 2:
        return (
            byte_values != ord("/") if element == b"?" else byte_values == element[-1]
        )
    is_negated = element.startswith(b"[!") and element != b"[!]"
    in_class = np.zeros(256, bool)
    for range_start, range_end in CHAR_CLASS_MEMBER_PATTERN.findall(
        element[1 + is_negated : -1]
    ):
        in_class[ord(range_start) : ord(range_end or range_start) + 1] = True
    return ~in_class & (byte_values != ord("/")) if is_negated else in_class


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant bit first."""
    padded = np.zeros((len(bits), 64 * (bits.shape[1] // 64 + 1)), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")
