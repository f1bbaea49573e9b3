"""Language identification for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents". A text
is modelled as a sequence of short monolingual spans, each scored by a per-language character n-gram model.
Expectation-maximisation (EM) estimates the mixture weights of a set of languages. Languages are added greedily, one
at a time, while the log-likelihood gain exceeds a penalty.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from riglake.llm.arrays import (
    counts_to_offsets,
    build_list_array,
    counts_to_group_ids,
    concat_ranges,
    iter_text_slices,
)
from riglake.llm.runtime import prepare, sanitize_utf8

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 18
_SPAN_LETTERS = 32
_SLICE_BYTES = 1 << 18
# Cap each span's log-likelihood contribution so that a name or a hash cannot add a language.
_MAX_EVIDENCE = 6.0
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams of length one to four."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 6.0) -> DataFrame:
        """Add ``languages`` with their proportions of ``text``, and the top language as ``lang_pred`` and ``score``.

        Each additional language must increase the log-likelihood by ``penalty`` plus half the log of the span count.
        Ties are broken by language sort order. Null texts and texts without letters get ``und`` with score 0, as do
        all texts if the model is empty. Rows are scored independently, and existing output columns are overwritten.
        """
        broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(self)

        @arrow_udf(_RESULT_SCHEMA)
        def predict_languages(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value._describe(chunk, penalty)
                    for chunk in iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

        prediction = predict_languages(sanitize_utf8())
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "languages")}
        )

    def _describe(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        letters, counts = _extract_letters(texts)
        # Column 0 represents "und" and ranks first only when all weights are zero.
        weights = np.zeros((len(texts), len(self.languages) + 1))
        labels = pa.array([UNDETERMINED, *self.languages])
        if self.languages and len(letters):
            weights[counts > 0, 1:] = _fit_language_mixture(
                *self._span_likelihoods(letters, counts[counts > 0]), penalty
            ).T
        order = np.argsort(-weights, axis=1, kind="stable")
        weights = np.minimum(np.take_along_axis(weights, order, axis=1), 1.0)
        entries = pa.StructArray.from_arrays(
            [labels.take(order[weights > 0]), weights[weights > 0]], ["lang", "share"]
        )
        columns = [
            labels.take(order[:, 0]),
            pa.array(weights[:, 0]),
            build_list_array(entries, (weights > 0).sum(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])

    def _span_likelihoods(
        self, letters: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language span likelihoods relative to the best language, and the span count of each text."""
        span_counts = -(-counts // _SPAN_LETTERS)
        text_ids = counts_to_group_ids(span_counts)
        starts = (
            counts_to_offsets(counts)[text_ids]
            + concat_ranges(np.zeros_like(span_counts), span_counts)
            * counts[text_ids]
            // span_counts[text_ids]
        )
        scores = np.zeros((len(self.languages), len(starts)))
        for buckets in _hash_ngrams(letters, counts):
            for score, log_probs in zip(scores, self.log_probabilities):
                score += np.add.reduceat(log_probs[buckets], starts)
        # Rescale the scores: n-grams overlap, so each letter was counted once per n-gram size.
        return (
            np.exp((scores - scores.max(axis=0)) / _MAX_NGRAM_SIZE)
            + np.exp(-_MAX_EVIDENCE),
            span_counts,
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. Rows with no language or no letters are ignored.

    Each task pre-aggregates its rows, so a dominant language does not become a hot key. At most one count per
    language and hash bucket is collected to the driver.
    """
    prepare(docs.sparkSession)
    totals = (
        docs.filter(col("lang").isNotNull())
        .select("lang", sanitize_utf8().alias("text"))
        .mapInArrow(_count_ngrams, "lang string, bucket int, grams bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["grams"].to_numpy()
    # Smooth all languages with the same floor; otherwise unseen n-grams would favour the one with the least data.
    probabilities = (
        0.99 * counts / counts.sum(axis=1, keepdims=True) + 0.01 / counts.shape[1]
    )
    return LanguageModel(tuple(languages), np.log(probabilities))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _SLICE_BYTES
            ):
                for buckets in _hash_ngrams(*_extract_letters(texts)):
                    totals[lang.as_py()] += np.bincount(
                        buckets, minlength=1 << _BUCKET_BITS
                    )
    for lang, counts in totals.items():
        bucket_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(bucket_ids)),
                "bucket": bucket_ids,
                "grams": counts[bucket_ids],
            }
        )


@functools.cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to zero."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase letter code points of all texts, with a zero after each word, and the count per text."""
    joined = "".join(f"{text} " for text in pc.utf8_lower(texts).to_pylist())
    code_points = _build_letter_lookup()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    keep_mask = code_points > 0
    keep_mask[1:] |= code_points[:-1] > 0
    positions = np.flatnonzero(keep_mask)
    return code_points[positions], np.diff(
        np.searchsorted(
            positions, counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        )
    )


def _hash_ngrams(letters: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, yield the hash bucket of the n-gram ending at each letter. N-grams never cross text boundaries."""
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    hashes = np.zeros_like(letters)
    for length in range(1, _MAX_NGRAM_SIZE + 1):
        hashes = np.roll(hashes, 1)
        hashes[starts] = 0
        hashes = ((hashes ^ (hashes >> 15)) + letters + length) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _fit_language_mixture(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture weight of each language (rows) in each text (columns). Unselected languages get zero."""
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods), counts_to_offsets(span_counts)[:-1], axis=1
    )
    weights = np.zeros_like(monolingual_scores)
    best_scores = monolingual_scores.max(axis=0)
    active_texts = np.arange(len(span_counts))
    weights[monolingual_scores.argmax(axis=0), active_texts] = 1.0
    for num_languages in range(2, len(likelihoods) + 1):
        # Try adding the unselected language with the largest log-likelihood gradient.
        current_weights = weights[:, active_texts]
        gradients = np.where(
            current_weights > 0,
            0.0,
            _expectation_step(likelihoods, span_counts, current_weights)[0],
        )
        trial_weights = current_weights * (1 - 1 / num_languages)
        trial_weights[gradients.argmax(axis=0), np.arange(len(active_texts))] += (
            1 / num_languages
        )
        for _ in range(12):
            trial_weights *= _expectation_step(likelihoods, span_counts, trial_weights)[
                0
            ]
        trial_scores = np.add.reduceat(
            np.log(_expectation_step(likelihoods, span_counts, trial_weights)[1]),
            counts_to_offsets(span_counts)[:-1],
        )

        improved = (
            trial_scores - best_scores[active_texts] > penalty + np.log(span_counts) / 2
        )
        active_texts = active_texts[improved]
        likelihoods = likelihoods[:, np.repeat(improved, span_counts)]
        span_counts = span_counts[improved]
        if not len(active_texts):
            break
        weights[:, active_texts], best_scores[active_texts] = (
            trial_weights[:, improved],
            trial_scores[improved],
        )
    return weights


def _expectation_step(
    likelihoods: np.ndarray, span_counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the EM update factors (mean responsibility divided by weight) and each span's mixture likelihood."""
    mixture_likelihoods = (np.repeat(weights, span_counts, axis=1) * likelihoods).sum(
        axis=0
    )
    return (
        np.add.reduceat(
            likelihoods / mixture_likelihoods,
            counts_to_offsets(span_counts)[:-1],
            axis=1,
        )
        / span_counts,
        mixture_likelihoods,
    )
