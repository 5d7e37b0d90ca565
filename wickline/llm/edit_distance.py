"""Check whether two strings are within a given Levenshtein distance."""

import math
from os.path import commonprefix

# Number of characters processed between checks of the exact distance against its limit.
EARLY_EXIT_CHECK_INTERVAL = 32

# The (left, right) word counts to skip when searching for the next matching word, smallest total first.
MAX_SKIPPED_WORDS = 8
SKIP_OFFSETS = [
    (left_skip, total - left_skip)
    for total in range(1, MAX_SKIPPED_WORDS + 1)
    for left_skip in range(total + 1)
]


def within_edits(left: str, right: str, allowed: int) -> bool:
    """Return whether at most `allowed` insertions, deletions and substitutions turn one string into the other."""
    prefix_len = len(commonprefix([left, right]))
    # Stripping a common prefix or suffix and reversing both strings all preserve the distance.
    left = left[prefix_len:][::-1]
    right = right[prefix_len:][::-1]
    suffix_len = len(commonprefix([left, right]))
    return edit_distance(left[suffix_len:], right[suffix_len:], allowed) <= allowed


def plainly_within_edits(left: str, right: str, allowed: int) -> bool:
    """Return whether a word alignment proves `within_edits`. This is much faster and confirms most near-duplicates."""
    gaps = _unmatched_segments(left.split(" "), right.split(" "))
    upper_bound = sum(
        max(len(left_gap), len(right_gap)) for left_gap, right_gap in gaps
    )
    return (
        upper_bound <= allowed
        or upper_bound <= 2 * allowed
        and sum(edit_distance(*gap) for gap in gaps) <= allowed
    )


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Return the exact Levenshtein distance, or some value above `limit` if the distance exceeds it.

    The dynamic programming matrix is computed one column at a time as bit vectors (Myers, JACM 1999). Values never
    decrease along the diagonal that ends in the result, so the loop exits early once they exceed the limit.
    """
    shorter, longer = sorted((left, right), key=len)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(longer):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    column_mask = (1 << len(longer)) - 1
    vert_pos = column_mask
    vert_neg = 0
    processed = 0
    distance = len(longer) - len(shorter)
    while processed < len(shorter) and distance <= limit:
        for char in shorter[processed : processed + EARLY_EXIT_CHECK_INTERVAL]:
            matches = char_masks.get(char, 0) | vert_neg
            diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
            horiz_pos = (vert_neg | column_mask ^ (diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | column_mask ^ (diag_zero | horiz_pos)) & column_mask
            vert_neg = horiz_pos & diag_zero & column_mask
        processed = min(processed + EARLY_EXIT_CHECK_INTERVAL, len(shorter))
        above_diagonal = column_mask >> len(shorter) - processed
        distance = (
            processed
            + (vert_pos & above_diagonal).bit_count()
            - (vert_neg & above_diagonal).bit_count()
        )
    return distance


def _unmatched_segments(left: list[str], right: list[str]) -> list[tuple[str, str]]:
    """Return the segment pairs left unmatched by a greedy word alignment. Editing these makes the texts equal."""
    gaps = []
    i = 0
    j = 0
    left_end = len(left)
    right_end = len(right)
    while i < left_end or j < right_end:
        if i < left_end and j < right_end and left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        for left_skip, right_skip in SKIP_OFFSETS:
            if (
                i + left_skip < left_end
                and j + right_skip < right_end
                and left[i + left_skip] == right[j + right_skip]
            ):
                break
        else:
            left_skip = min(left_end - i, MAX_SKIPPED_WORDS)
            right_skip = min(right_end - j, MAX_SKIPPED_WORDS)
        # A pure insertion or deletion of words also includes one separating space.
        gaps.append(
            (
                " ".join(left[i : i + left_skip]) + " " * (not right_skip),
                " ".join(right[j : j + right_skip]) + " " * (not left_skip),
            )
        )
        i, j = i + left_skip, j + right_skip
    return gaps
