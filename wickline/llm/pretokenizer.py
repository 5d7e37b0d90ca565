"""Split text into pre-tokens for byte-level BPE, using vectorised array operations instead of a regular expression.

A pre-token is an English contraction such as `'ll`; a run of letters, of digits or of other symbols, with at most
one leading space; or a run of whitespace, excluding its last character when other text follows.

Each code point has a character class, and each class defines a transition function on a small finite automaton.
Function composition is associative, so a prefix scan gives the state at every position without looping over the
characters (Ladner and Fischer, Parallel Prefix Computation, 1980).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.texts import TextArray

# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Suffixes that may follow the apostrophe in a contraction.
SHORT_CONTRACTIONS = "stmd"
LONG_CONTRACTIONS = ("re", "ve", "ll")

CLASSES = (
    LETTER,
    SHORT_ENDING,
    LONG_ENDING,
    DIGIT,
    SYMBOL,
    APOSTROPHE,
    BLANK,
    LAST_BLANK,
    LAST_SPACE,
) = range(9)
STATES = (
    FRESH,
    AFTER_SPACE,
    AFTER_APOSTROPHE,
    IN_ENDING,
    IN_WORD,
    IN_NUMBER,
    IN_SYMBOLS,
    IN_BLANKS,
) = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of `char_class`, and whether that character starts a pre-token."""
    if char_class in (LAST_SPACE, LAST_BLANK):
        return AFTER_SPACE if char_class == LAST_SPACE else FRESH, True
    if char_class == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if char_class == DIGIT:
        return IN_NUMBER, state not in (AFTER_SPACE, IN_NUMBER)
    if char_class in (SYMBOL, APOSTROPHE):
        is_start = state not in (AFTER_SPACE, AFTER_APOSTROPHE, IN_SYMBOLS)
        return (
            AFTER_APOSTROPHE if is_start and char_class == APOSTROPHE else IN_SYMBOLS
        ), is_start
    if state == IN_ENDING or (state, char_class) == (AFTER_APOSTROPHE, SHORT_ENDING):
        return FRESH, False
    if (state, char_class) == (AFTER_APOSTROPHE, LONG_ENDING):
        return IN_ENDING, False
    return IN_WORD, state not in (AFTER_SPACE, IN_WORD)


class Pretokenizer:
    """Splits text using precomputed character classes and transition functions, composed by table lookup."""

    def __init__(self):
        self._classes = _code_point_classes()
        step_fns = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        reset_fns = [(function[FRESH],) * len(STATES) for function in step_fns]
        functions = _composition_closure([*step_fns, *reset_fns])
        fn_to_id = {function: idx for idx, function in enumerate(functions)}
        self._inner, self._opening = (
            np.array([fn_to_id[f] for f in group], np.uint8)
            for group in (step_fns, reset_fns)
        )
        self._composed = _build_pair_table(
            [[fn_to_id[_compose(f, g)] for g in functions] for f in functions]
        )
        self._starts = _build_pair_table(
            [
                [_transition(f[FRESH], char_class)[1] for char_class in CLASSES]
                for f in functions
            ]
        ).view(bool)

    def slices(self, texts: TextArray) -> TextArray:
        """Return the same bytes with offsets at pre-token boundaries. No pre-token spans two texts."""
        if not len(texts.data):
            return TextArray(texts.data, np.zeros(1, np.int64))
        byte_offsets = np.flatnonzero(texts.starts_character())
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_starts = np.searchsorted(
            byte_offsets, texts.offsets[texts.offsets < len(texts.data)]
        )
        classes = self._classify(code_points, text_starts)
        function_ids = self._inner.take(classes)
        function_ids[text_starts] = self._opening[classes[text_starts]]
        is_start = np.append(
            True,
            _lookup_pairs(self._starts, self._scan(function_ids)[:-1], classes[1:]),
        )
        is_start[text_starts] = True
        return TextArray(
            texts.data,
            np.append(byte_offsets[np.flatnonzero(is_start)], len(texts.data)),
        )

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Classify each code point using the next one in the same text, so that the automaton needs no lookahead."""
        classes = self._classes.take(code_points)
        lookahead = np.roll(code_points, -1)
        lookahead[text_starts - 1] = ord(" ")
        whitespace_idx = np.flatnonzero(classes == BLANK)
        run_end_idx = whitespace_idx[
            self._classes.take(lookahead[whitespace_idx]) != BLANK
        ]
        classes[run_end_idx] = np.where(
            code_points[run_end_idx] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        for first, second in LONG_CONTRACTIONS:
            classes[(code_points == ord(first)) & (lookahead == ord(second))] = (
                LONG_ENDING
            )
        return classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(function_ids) < 2:
            return function_ids
        scanned = function_ids.copy()
        scanned[1::2] = self._scan(
            _lookup_pairs(self._composed, function_ids[:-1:2], function_ids[1::2])
        )
        scanned[2::2] = _lookup_pairs(
            self._composed, scanned[1:-1:2], function_ids[2::2]
        )
        return scanned


def _code_point_classes() -> np.ndarray:
    """Classify all code points using Arrow's Unicode tables. Surrogates never occur in text and are treated as `?`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    encoded = TextArray.of(pa.array([all_chars.encode(errors="replace")]))
    offsets = np.append(np.flatnonzero(encoded.starts_character()), len(encoded.data))
    characters = TextArray(encoded.data, offsets).to_arrow().cast(pa.string())
    classes = np.full(len(characters), SYMBOL, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = DIGIT
    classes[WHITE_SPACE] = BLANK
    classes[list(SHORT_CONTRACTIONS.encode())] = SHORT_ENDING
    classes[ord("'")] = APOSTROPHE
    return classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the generators under function composition."""
    functions, frontier = set(), set(generators)
    while frontier:
        functions |= frontier
        frontier = {
            _compose(function, generator)
            for function in frontier
            for generator in generators
        } - functions
    return sorted(functions)


def _build_pair_table(rows: list[list[int]]) -> np.ndarray:
    table = np.zeros((256, 256), np.uint8)
    table[: len(rows), : len(rows[0])] = rows
    return table


def _lookup_pairs(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)
