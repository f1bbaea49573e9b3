"""Estimate password guess counts by minimum-cost segmentation into patterns (Wheeler, USENIX Security 2016).

Costs are measured in bits (log2 of the guess count), so segment costs are additive.
"""

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Common passwords and placeholders, most frequent first.
COMMON_WORDS = """
password admin qwerty letmein welcome secret changeme test example default root guest login user token key api
access your my here pass passwd dummy sample placeholder redacted none null true false todo master hello monkey
dragon iloveyou sunshine princess football baseball shadow superman trustno summer winter spring autumn insert
replace enter string value config settings required optional private public auth new old get self the
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the row above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_GUESSES = {
    re.compile(f"(?=({'[-/._]?'.join(order)}))"): 365 * 100 for order in _DATE_ORDERS
}
_DATE_GUESSES[re.compile("(?=((?:19|20)[0-9]{2}))")] = 100
# Match short, overlapping repeats at every position, and maximal repeats of any length.
_REPEAT_PATTERNS = (
    re.compile(r"(?=((.{1,16}?)\2{1,16}))"),
    re.compile(r"((.{1,16}?)\2++)"),
)
_MAX_WALK_LENGTH = 32
# Per-segment penalty for guessing which pattern type comes next.
SEGMENT_BITS = 1.5


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


class GuessEstimator:
    """Estimates guess counts using a ranked dictionary of ``COMMON_WORDS`` followed by ``words``, in order."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), start=1)
        }
        self._prefixes = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> list[Segment]:
        """Return the segmentation of ``value`` with the minimum total cost in bits."""
        # For each prefix, track the minimum cost and the start and pattern of its last segment.
        min_costs = array("d", [0.0]) + array("d", [math.inf]) * len(value)
        starts = array("q", [0]) * len(min_costs)
        patterns = [""] * len(min_costs)

        def update_min_cost(start: int, end: int, pattern: str, bits: float) -> None:
            if (total := min_costs[start] + bits + SEGMENT_BITS) < min_costs[end]:
                min_costs[end], starts[end], patterns[end] = total, start, pattern

        matches = self.matches(value)
        bits_per_char = brute_force_bits(value)
        brute_force_start = 0
        match = next(matches, None)
        for pos in range(len(value)):
            while match and match.start == pos:
                update_min_cost(*match)
                match = next(matches, None)
            # Brute-force cost is constant per character, so only the best start so far needs to be tracked.
            if (
                min_costs[pos]
                <= min_costs[brute_force_start]
                + (pos - brute_force_start) * bits_per_char
            ):
                brute_force_start = pos
            update_min_cost(
                brute_force_start,
                pos + 1,
                "brute_force",
                (pos + 1 - brute_force_start) * bits_per_char,
            )

        segments, end = [], len(value)
        while end:
            segments.append(
                Segment(
                    starts[end],
                    end,
                    patterns[end],
                    min_costs[end] - min_costs[starts[end]],
                )
            )
            end = starts[end]
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return the dictionary, date, repeat, keyboard walk and sequence matches in ``value``, ordered by start."""
        dates = (_match_dates(value, pattern) for pattern in _DATE_GUESSES)
        repeats = (self._repeats(value, pattern) for pattern in _REPEAT_PATTERNS)
        match_iterators = (
            self._words(value),
            *dates,
            *repeats,
            _match_keyboard_walks(value),
            _match_sequences(value),
        )
        return heapq.merge(*match_iterators, key=lambda match: match.start)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = "".join(character.lower()[0] for character in value).translate(
            LEET_SUBSTITUTIONS
        )
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    bits = math.log2(self._ranks[word]) + _variation_bits(
                        word, value[start:end]
                    )
                    yield Segment(start, end, "word", bits)
                end += 1

    def _repeats(self, value: str, pattern: re.Pattern) -> Iterator[Segment]:
        unit_bits = {}
        for match in pattern.finditer(value):
            repeated_text, unit = match.groups()
            if unit not in unit_bits:
                unit_bits[unit] = (
                    sum(segment.bits for segment in self.cheapest(unit)) - SEGMENT_BITS
                )
            yield Segment(
                *match.span(1),
                "repeat",
                unit_bits[unit] + math.log2(len(repeated_text) // len(unit)),
            )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in ``value``."""
    char_class_sizes = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[^0-9a-zA-Z]": 33}
    alphabet_size = sum(
        size
        for char_class, size in char_class_sizes.items()
        if re.search(char_class, value)
    )
    return math.log2(
        min(alphabet_size, 16)
        if re.fullmatch("[0-9a-f]+", value)
        else max(alphabet_size, 1)
    )


def _variation_bits(word: str, variant: str) -> int:
    """Return the extra cost of leetspeak substitutions and capitalization.

    Each substitution costs one bit. All caps or an initial capital adds one bit; other mixed case adds one per letter.
    """
    num_substitutions = sum(
        expected != actual for expected, actual in zip(word, variant.lower())
    )
    if variant == variant.lower():
        return num_substitutions
    return num_substitutions + (
        1 if variant in (variant.upper(), variant.capitalize()) else len(word)
    )


def _match_dates(value: str, pattern: re.Pattern) -> Iterator[Segment]:
    for match in pattern.finditer(value):
        yield Segment(
            *match.span(1),
            "date",
            math.log2(_DATE_GUESSES[pattern]) + (0 if match[1].isdigit() else 2),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, direction at each turn, and use of Shift."""
    key_positions = [_KEY_POSITIONS.get(character, (-9, -9)) for character in value]
    steps = [
        (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in zip(key_positions, key_positions[1:])
    ]
    for start in range(len(steps)):
        turns = 0
        shifts = int(value[start] in _SHIFTED_KEYS)
        for pos in range(start, min(start + _MAX_WALK_LENGTH, len(steps))):
            if steps[pos] not in _ADJACENT_KEY_OFFSETS:
                break
            turns += pos == start or steps[pos] != steps[pos - 1]
            shifts += value[pos + 1] in _SHIFTED_KEYS
            if (length := pos + 2 - start) > 2:
                guesses = (
                    len(_SHIFTED_KEYS)
                    * length
                    * len(_ADJACENT_KEY_OFFSETS) ** turns
                    * 2 ** min(shifts, length - shifts + 1)
                )
                yield Segment(
                    start, start + length, "keyboard_walk", math.log2(guesses)
                )


def _match_sequences(value: str) -> Iterator[Segment]:
    steps = [ord(curr) - ord(prev) for prev, curr in zip(value, value[1:])]
    for start, step in enumerate(steps):
        for pos in range(start + 1, min(start + _MAX_WALK_LENGTH, len(steps))):
            if abs(step) != 1 or steps[pos] != step:
                break
            yield Segment(
                start, pos + 2, "sequence", math.log2(2 * 26 * (pos + 2 - start))
            )
