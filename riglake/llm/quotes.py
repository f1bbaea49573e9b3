"""Parse a message into original and quoted text by quote level."""

import re
import unicodedata
from itertools import groupby
from typing import NamedTuple

import xxhash

_LINE = re.compile(r"^((?:[ \t]*>)*)(.*)$", re.MULTILINE)
_SENTENCE_END = re.compile(r"[.!?。]\s")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches the end of a mail client's attribution line ("... wrote:") in English, French, German and Spanish.
ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb\b.{0,200}|escribió) ?:\s*$"
)


class Passage(NamedTuple):
    level: int
    digest: int
    weight: int
    short_line: bool


def strip_quoted_lines(text: str) -> str:
    """Remove quoted lines and their attribution lines. Text with no quotes is returned unchanged."""
    lines = _parse_quote_levels(text)
    if not any(level for level, _ in lines):
        return text
    runs = groupby(lines, lambda line: line[0] > 0)
    unquoted_blocks = (
        "\n".join(content for _, content in run)
        for is_quoted, run in runs
        if not is_quoted
    )
    return "\n".join(block.strip("\n") for block in unquoted_blocks if block.strip())


def extract_passages(text: str, short_line_threshold: int = 0) -> list[Passage]:
    """Return the distinct passages at each quote level, ignoring case, punctuation and whitespace.

    Passages include both sentences, which still match after rewrapping, and lines, which still match when only part
    of a list is quoted. ``short_line`` marks a whole line with fewer than ``short_line_threshold`` letters and digits.
    """
    passages = {}
    for (level, _), run in groupby(
        _parse_quote_levels(text), lambda line: (line[0], not line[1].strip())
    ):
        paragraph = [
            unicodedata.normalize("NFKC", content).casefold() for _, content in run
        ]
        sentences = dict.fromkeys(_SENTENCE_END.split(" ".join(paragraph)), False)
        for passage, is_line in (sentences | dict.fromkeys(paragraph, True)).items():
            if normalized := _keep_alphanumeric(passage):
                key = (
                    level,
                    xxhash.xxh64_intdigest(normalized.encode()) >> 1,
                    len(normalized),
                )
                passages[key] = passages.get(key) or (
                    is_line and len(normalized) < short_line_threshold
                )
    return sorted(Passage(*key, short_line) for key, short_line in passages.items())


def _keep_alphanumeric(passage: str) -> str:
    """Keep only letters and digits. Nearly all other characters are ASCII, which is fastest to remove as bytes."""
    stripped = passage.encode().translate(None, _ASCII_SEPARATORS).decode()
    return stripped if stripped.isalnum() else "".join(filter(str.isalnum, stripped))


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level (the number of leading ``>``) and content, skipping attribution lines."""
    lines, next_level = [], 0
    for markers, content in reversed(_LINE.findall(text)):
        level = markers.count(">")
        if next_level <= level or not ATTRIBUTION.search(content):
            lines.append((level, content))
        next_level = level if content.strip() else next_level
    return lines[::-1]
