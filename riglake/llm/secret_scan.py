"""Detect secrets in text by matching known patterns and finding high-entropy values in credential contexts.

Patterns alone miss passwords that are short or contain punctuation, and context alone flags every ``changeme``.
Each value in a credential context is therefore scored by how hard it is to guess, assuming the attacker also knows
the most frequent words in the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from riglake.llm.arrays import iter_text_slices
from riglake.llm.guessing import GuessEstimator
from riglake.llm.runtime import prepare, sanitize_utf8


class SecretPattern(NamedTuple):
    """A regex whose full match is reported if its single capture group has at least ``shortest`` characters."""

    pattern: str
    shortest: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretPattern("(AKIA[A-Z0-9]+)", 18),
    "hex": SecretPattern("([0-9a-f]{16,})", 16),
}
HIGH_ENTROPY_KIND = "unguessable"

# Match assignments, authorization headers and URL userinfo. The last matched group captures the value.
CONTEXT_PATTERNS = (
    r"""(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|(?:api|access|secret|private|auth)[_-]?key)"""
    r"""["']? *(?:=>|:=|[:=]) *(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;<>()\[\]{}]+))""",
    r"(?:Bearer|Authorization: *Basic) +([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s/:@]+:([^\s/@]+)@",
)

_SECRET_KINDS = [*SECRET_PATTERNS, HIGH_ENTROPY_KIND]
_COMBINED_PATTERN = "|".join(
    [*(rule.pattern for rule in SECRET_PATTERNS.values()), *CONTEXT_PATTERNS]
)
_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, guess_bits: double, patterns: array<string>>>"
_ARROW_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "guess_bits": pa.float64(),
    "patterns": pa.list_(pa.string()),
}


def find_secrets(
    docs: DataFrame, words: Sequence[str] = (), *, min_bits: float = 33.0
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start and kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Each of the
    ``SECRET_PATTERNS`` is applied independently and yields leftmost, non-overlapping matches; an assignment's span
    runs from its keyword to the end of its value.

    A value matched by ``CONTEXT_PATTERNS`` is reported as ``unguessable`` if its guess cost is at least ``min_bits``
    for an attacker who knows ``words``. The default is roughly ten billion guesses. These spans also include
    ``guess_bits`` and the ``patterns`` of the lowest-cost segmentation.

    Each row is scanned independently and in full. Null or empty text yields no spans. An existing ``secrets`` column
    is overwritten.
    """
    broadcast_estimator = prepare(docs.sparkSession).sparkContext.broadcast(
        GuessEstimator(words)
    )

    @arrow_udf(_SECRETS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = [()] * len(texts)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, _COMBINED_PATTERN)
        ):
            spans = _find_secret_spans(
                texts[row_index].as_py(), broadcast_estimator.value, min_bits
            )
            spans_by_row[row_index] = sorted(
                spans, key=lambda span: (span[1], _SECRET_KINDS.index(span[0]), span[2])
            )
        return pa.array(spans_by_row, pa.list_(pa.struct(_ARROW_FIELDS)))

    return docs.withColumn("secrets", scan(sanitize_utf8()))


def get_frequent_words(docs: DataFrame, top_n: int = 30_000) -> list[str]:
    """Return the corpus's ``top_n`` most frequent words of 3 to 20 letters, lowercased, by descending frequency."""
    prepare(docs.sparkSession)
    counts = docs.select(sanitize_utf8().alias("text")).mapInArrow(
        _count_words, "word string, uses bigint"
    )
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "word")
        .limit(top_n)
    )
    return top_words.toArrow()["word"].to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], 1 << 23):
            tokens, counts = pc.value_counts(
                pc.ascii_split_whitespace(texts).flatten()
            ).flatten()
            words = pc.utf8_lower(pc.ascii_trim(tokens, """.,;:!?"'()"""))
            lengths = pc.utf8_length(words).to_numpy()
            is_valid = pc.and_(
                pc.utf8_is_alpha(words), (lengths >= 3) & (lengths <= 20)
            )
            yield pa.record_batch({"word": words, "uses": counts}).filter(is_valid)


def _find_secret_spans(
    text: str, estimator: GuessEstimator, min_bits: float
) -> Iterator[tuple]:
    for kind, rule in SECRET_PATTERNS.items():
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[1]) >= rule.shortest:
                yield kind, *match.span(), None, None
    context_matches = (
        match
        for pattern in CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    )
    for start, end in {match.span(match.lastindex) for match in context_matches}:
        segments = estimator.cheapest(text[start:end])
        if (bits := sum(segment.bits for segment in segments)) >= min_bits:
            yield HIGH_ENTROPY_KIND, start, end, bits, [
                segment.pattern for segment in segments
            ]
