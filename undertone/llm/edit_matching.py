"""Approximate multi-pattern string matching within an edit budget, with no false negatives.

By the pigeonhole principle, if a pattern split into k + 1 pieces occurs with k edits, one piece occurs exactly.
A single Aho-Corasick automaton finds the pieces of all patterns; the regions around its hits are then verified.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick

# A group has at most three pieces, so at most two edits can shift one piece relative to another.
_TEAM_SLACK = 2


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between the pattern and any substring of the text.

    Uses the bit-parallel algorithm of Myers (1999), which stores the deltas of a whole DP column as bit vectors.
    """
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    all_bits = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ all_bits
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_bit:
            distance += 1
        elif horiz_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
    return min_distance


def _pieces(
    pattern: str, budget: int
) -> Iterator[tuple[str, int, list[tuple[str, int]]]]:
    """Yield each of the ``budget + 1`` pieces, its start, and its supporting substrings with relative offsets.

    Pieces form groups of two or three. Some group has fewer edits than pieces, so one of its pieces
    matches exactly, and so does one half of another. These halves are the supporting substrings.
    """
    n_pieces = budget + 1
    bounds = list(pairwise(len(pattern) * i // n_pieces for i in range(n_pieces + 1)))
    for group_start, group_stop in pairwise(
        [*range(0, max(n_pieces - 1, 1), 2), n_pieces]
    ):
        for start, end in bounds[group_start:group_stop]:
            siblings = (
                (low, (low + high) // 2, high)
                for low, high in bounds[group_start:group_stop]
                if low != start
            )
            halves = [
                (pattern[low:high], low - start)
                for splits in siblings
                for low, high in pairwise(splits)
            ]
            yield pattern[start:end], start, halves


class EditMatcher:
    """Approximate matcher for non-empty patterns, each with an edit budget smaller than its length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self._patterns, self._budgets = patterns, budgets
        entries_by_piece: dict[str, list] = {}
        for pattern_idx, (pattern, budget) in enumerate(zip(patterns, budgets)):
            for piece, start, supporting_substrings in _pieces(pattern, budget):
                entries_by_piece.setdefault(piece, []).append(
                    (pattern_idx, start, supporting_substrings)
                )
        self._automaton = ahocorasick.Automaton()
        for piece, entries in entries_by_piece.items():
            self._automaton.add_word(piece, (len(piece) - 1, entries))
        self._automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the index and minimum edit distance of each pattern that matches within its budget."""
        for pattern_idx, regions in self._candidate_regions(text).items():
            pattern = self._patterns[pattern_idx]
            candidates = {text[low:high] for low, high in _merge_regions(regions)}
            distance = min(
                min_substring_distance(pattern, candidate) for candidate in candidates
            )
            if distance <= self._budgets[pattern_idx]:
                yield pattern_idx, distance

    def _candidate_regions(self, text: str) -> dict[int, list[list[int]]]:
        regions_by_pattern: dict[int, list[list[int]]] = {}
        for hit_end, (end_offset, entries) in (
            self._automaton.iter(text) if self._patterns else ()
        ):
            pos = hit_end - end_offset
            for pattern_idx, start, supporting_substrings in entries:
                if not supporting_substrings or _has_supporting_matches(
                    text, pos, supporting_substrings
                ):
                    budget = self._budgets[pattern_idx]
                    regions = regions_by_pattern.setdefault(pattern_idx, [])
                    region = [
                        max(pos - start - budget, 0),
                        pos - start + len(self._patterns[pattern_idx]) + budget,
                    ]
                    regions[-1:] = _merge_regions([*regions[-1:], region])
        return regions_by_pattern


def _has_supporting_matches(
    text: str, pos: int, supporting_substrings: list[tuple[str, int]]
) -> bool:
    for half, offset in supporting_substrings:
        if (
            half
            in text[
                max(pos + offset - _TEAM_SLACK, 0) : max(
                    pos + offset + len(half) + _TEAM_SLACK, 0
                )
            ]
        ):
            return True
    return False


def _merge_regions(regions: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in sorted(regions):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
