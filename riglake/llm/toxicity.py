"""Toxicity scoring with a linear classifier chain (Read et al., "Classifier Chains for Multi-label Classification").

Each category has a logistic regression model whose features are the words of a text and the predicted probabilities
of the preceding categories. Later models are trained on out-of-fold probabilities, which are as noisy as those seen
at inference time; in-sample probabilities would make them overweight the preceding models.

Word features are binary and not normalized by text length, so a single insult is not diluted by a long document.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from riglake.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    distinct_per_group,
    flatten_lists,
    build_list_array,
    counts_to_group_ids,
    iter_text_slices,
)
from riglake.llm.optimize import minimize
from riglake.llm.runtime import prepare, sanitize_utf8
from riglake.llm.words import hash_alphanumeric_tokens
from riglake.operators.rows import first_per_key, explode_variants
from riglake.scratch import Workspace

# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_NO_FOLD = -1
_BLOCK_TEXTS = 512


class _Presence(NamedTuple):
    """A sparse binary document-term matrix, stored as flattened vocabulary indices and a word count per text."""

    words: np.ndarray
    counts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``: the sum of the word weights for each text."""
        sums = np.zeros(len(self.counts))
        for row_slice, block in self._blocks():
            sums[row_slice] = np.add.reduceat(
                np.append(weights.take(block.words), 0),
                counts_to_offsets(block.counts)[:-1],
            )
        return sums * (self.counts > 0)

    def spread(self, values: np.ndarray, num_words: int) -> np.ndarray:
        """Compute ``X.T @ values``: for each of ``num_words`` words, the sum over the texts that contain it."""
        sums = np.zeros(num_words)
        for row_slice, block in self._blocks():
            sums += np.bincount(
                block.words, np.repeat(values[row_slice], block.counts), num_words
            )
        return sums

    def renamed(self, index_map: np.ndarray) -> "_Presence":
        """Remap word indices through ``index_map``, dropping words that map to a negative index."""
        words = np.concatenate(
            [self.words[:0], *(index_map[block.words] for _, block in self._blocks())]
        )
        return _Presence(words[words >= 0], self.times(index_map >= 0).astype(int))

    def _blocks(self) -> Iterator[tuple[slice, "_Presence"]]:
        offsets = counts_to_offsets(self.counts)
        for start in range(0, len(self.counts), _BLOCK_TEXTS):
            row_slice = slice(start, min(start + _BLOCK_TEXTS, len(self.counts)))
            yield row_slice, _Presence(
                self.words[offsets[row_slice.start] : offsets[row_slice.stop]],
                self.counts[row_slice],
            )


@dataclass(frozen=True)
class CategoryModel:
    """The logistic regression model for one category."""

    word_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(
        self, presence: _Presence, previous_probs: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            presence.times(self.word_weights)
            + previous_probs @ self.earlier_weights
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    vocabulary: HashIndex
    links: tuple[CategoryModel, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``p_<category>`` probability column for each category, based on the full ``text``.

        Rows are scored independently. Null or empty text is scored like a text with no in-vocabulary words.
        """
        chain_broadcast = prepare(docs.sparkSession).sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    chain_broadcast.value._predict(batch)
                    for batch in iter_text_slices(texts)
                ]
            )
            return build_list_array(probs.ravel(), np.full(len(probs), probs.shape[1]))

        scores = predict(sanitize_utf8())
        return docs.withColumns(
            {f"p_{name}": scores[i] for i, name in enumerate(self.categories)}
        )

    def accepted(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Return the original rows whose probability is below ``threshold`` in all of the given categories."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"))
        return scored.filter(
            array_max(array(*(f"p_{name}" for name in categories))) < threshold
        ).select("row.*")

    def _predict(self, texts: pa.Array) -> np.ndarray:
        presence = _encode_word_presence(
            self.vocabulary, *hash_alphanumeric_tokens(texts)
        )
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probabilities(presence, probs)])
        return probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 60_000,
    num_folds: int = 3,
    words_per_model: int = 3_000,
    l1_penalty: float = 0.1,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_rows`` labelled documents, sampled by the hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``, which are given in chain order. A null
    label excludes its row from that category only, and duplicate labels resolve to the maximum. A category with no
    labels predicts a low probability. ``l1_penalty`` is the L1 regularization strength for the word weights.

    Spark counts words and selects each model's most informative features, excluding its held-out fold to avoid
    leakage. A category's models are then fitted in parallel, each in one task with its feature matrix in memory.
    """
    prepare(docs.sparkSession)
    targets = array(
        *(coalesce(F.max(col(name).cast("int")), lit(-1)) for name in categories)
    )
    sample = (
        labels.groupBy("doc_id")
        .agg(targets.alias("targets"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with Workspace(docs.sparkSession) as workspace:
        # Assign folds by text hash so that a duplicate cannot leak the label of a held-out document.
        examples = workspace.materialize(
            docs.select("doc_id", sanitize_utf8().alias("text"))
            .join(broadcast(sample), "doc_id")
            .select(
                "doc_id",
                "targets",
                pmod(xxhash64("text"), lit(num_folds)).alias("fold"),
                arrow_udf(_hash_distinct_words, "array<bigint>")("text").alias("words"),
            )
        )
        selected_features = _select_word_features(
            examples, len(categories), num_folds, words_per_model
        ).toArrow()
        category_ids, fold_ids, hashes = (
            column.to_numpy() for column in selected_features.columns
        )
        unique_hashes, word_ids = np.unique(hashes.view(np.uint64), return_inverse=True)
        vocabulary = HashIndex(unique_hashes)
        encoded = workspace.materialize(_encode_examples(examples, vocabulary))
        models = []
        for category in range(len(categories)):
            # No model depends on the last category, so it needs no out-of-fold models.
            held_out_folds = range(
                _NO_FOLD, num_folds if category + 1 < len(categories) else 0
            )
            words_by_fold = {
                fold: np.sort(word_ids[(category_ids == category) & (fold_ids == fold)])
                for fold in held_out_folds
            }
            models.append(
                _fit_category(
                    encoded,
                    words_by_fold,
                    len(unique_hashes),
                    tuple(models),
                    l1_penalty,
                )
            )
    return ClassifierChain(
        tuple(categories),
        vocabulary,
        tuple(fold_models[_NO_FOLD] for fold_models in models),
    )


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    hashed_batches = (
        distinct_per_group(*hash_alphanumeric_tokens(batch))
        for batch in iter_text_slices(texts)
    )
    return pa.concat_arrays(
        [
            build_list_array(hashes.view(np.int64), counts)
            for hashes, counts in hashed_batches
        ]
    )


def _encode_word_presence(
    vocabulary: HashIndex, hashes: np.ndarray, counts: np.ndarray
) -> _Presence:
    match_positions, word_ids = vocabulary.find(hashes.view(np.uint64))
    match_counts = np.bincount(
        counts_to_group_ids(counts)[match_positions], minlength=len(counts)
    )
    return _Presence(*distinct_per_group(word_ids.astype(np.int32), match_counts))


def _select_word_features(
    examples: DataFrame, num_categories: int, num_folds: int, words_per_model: int
) -> DataFrame:
    """Select the top words by G statistic for each category and held-out fold, using only the training folds."""
    cells = [
        (category, fold, label)
        for category in range(num_categories)
        for fold in range(num_folds)
        for label in (0, 1)
    ]
    count_exprs = [
        count_if((col("targets")[category] == label) & (col("fold") == fold))
        for category, fold, label in cells
    ]
    totals = examples.agg(array(*count_exprs)).first()[0]

    def score_feature(category: int, held_out: int) -> Column:
        cells_by_label = [
            [
                cells.index((category, fold, label))
                for fold in range(num_folds)
                if fold != held_out
            ]
            for label in (0, 1)
        ]
        observed_counts = [
            sum(col("tallies")[cell] for cell in label_cells)
            for label_cells in cells_by_label
        ]
        return _g_statistic(
            observed_counts,
            [
                sum(totals[cell] for cell in label_cells)
                for label_cells in cells_by_label
            ],
        )

    model_scores = [
        {
            "category": lit(category),
            "held_out": lit(held_out),
            "strength": score_feature(category, held_out),
        }
        for category in range(num_categories)
        for held_out in (_NO_FOLD, *range(num_folds))
    ]
    rank = row_number().over(
        Window.partitionBy("category", "held_out").orderBy(desc("strength"), "word")
    )
    return (
        examples.select("targets", "fold", explode("words").alias("word"))
        .groupBy("word")
        .agg(array(*count_exprs).alias("tallies"))
        .filter(
            sum(col("tallies")[cell] for cell in range(len(cells))) > num_categories
        )
        .select("word", explode_variants(model_scores))
        .filter(col("strength") >= _G_TEST_THRESHOLD)
        .withColumn("place", rank)
        .filter(col("place") <= words_per_model)
        .select("category", "held_out", "word")
    )


def _g_statistic(observed_counts: Sequence[Column], totals: Sequence[int]) -> Column:
    """Compute the G statistic comparing the label distribution of texts containing a word with that of all texts."""
    terms = (
        when(
            observed > 0,
            observed * log(observed / (sum(observed_counts) * (total / sum(totals)))),
        ).otherwise(0.0)
        for observed, total in zip(observed_counts, totals)
        if total
    )
    return 2 * sum(terms, lit(0.0))


def _encode_examples(examples: DataFrame, vocabulary: HashIndex) -> DataFrame:
    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return build_list_array(
            *_encode_word_presence(vocabulary, *flatten_lists(words))
        )

    return first_per_key(
        examples.withColumn("words", encode_words("words")),
        ["doc_id"],
        ["fold", "words"],
    )


def _fit_category(
    encoded: DataFrame,
    words_by_fold: Mapping[int, np.ndarray],
    vocabulary_size: int,
    previous_models: Sequence[Mapping[int, CategoryModel]],
    l1_penalty: float,
) -> dict[int, CategoryModel]:
    """Fit the category that follows ``previous_models``, with one model per held-out fold in ``words_by_fold``."""

    def fit_fold(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        held_out = key[0].as_py()
        order = np.argsort(sample["doc_id"])
        presence = _Presence(*flatten_lists(sample["words"].take(order)))
        fold_ids = sample["fold"].to_numpy()[order]
        previous_probs = np.empty((len(fold_ids), 0))
        for fold_models in previous_models:
            oof_probs = sum(
                (fold_ids == fold)
                * fold_models[fold].probabilities(presence, previous_probs)
                for fold in np.unique(fold_ids)
            )
            previous_probs = np.column_stack([previous_probs, oof_probs])
        labels = flatten_lists(sample["targets"])[0].reshape(len(fold_ids), -1)[
            order, len(previous_models)
        ]
        index_map = np.full(vocabulary_size, -1, np.int32)
        index_map[words_by_fold[held_out]] = np.arange(len(words_by_fold[held_out]))
        model = _fit_logistic_regression(
            presence,
            index_map,
            previous_probs,
            np.where(fold_ids == held_out, -1, labels),
            l1_penalty,
        )
        return pa.table(
            {"held_out": [key[0]]}
            | {name: [value] for name, value in vars(model).items()}
        )

    replicated = encoded.withColumn(
        "held_out", explode(lit(list(words_by_fold)))
    ).repartition(4 * len(words_by_fold), "held_out")
    schema = "held_out int, word_weights array<double>, earlier_weights array<double>, bias double"
    fitted = replicated.groupBy("held_out").applyInArrow(fit_fold, schema).collect()
    default_model = CategoryModel(
        np.zeros(vocabulary_size),
        np.zeros(len(previous_models)),
        _prior_log_odds(np.empty(0)),
    )
    return dict.fromkeys(words_by_fold, default_model) | {
        held_out: CategoryModel(*map(np.array, params)) for held_out, *params in fitted
    }


def _fit_logistic_regression(
    presence: _Presence,
    index_map: np.ndarray,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    l1_penalty: float,
) -> CategoryModel:
    """Fit a logistic regression on the words selected by ``index_map``, ignoring rows with a label below zero."""
    is_labelled = labels >= 0
    matrix = presence.renamed(index_map)
    num_words = np.sum(index_map >= 0)
    prior = _prior_log_odds(labels)
    dense = np.column_stack([previous_probs, np.ones(len(labels))])
    # Precondition so that the optimizer takes larger steps along rare features, whose gradients are small.
    scale = (
        np.concatenate([matrix.spread(is_labelled, num_words), is_labelled @ dense**2])
        + 1.0
    ) ** -0.25

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        word_weights, dense_weights = np.split(params * scale, [num_words])
        logits = matrix.times(word_weights) + dense @ dense_weights + prior
        error = (_sigmoid(logits) - labels) * is_labelled
        smooth_abs = np.sqrt(word_weights**2 + 0.01)
        loss = (
            (np.logaddexp(0, logits) - labels * logits) @ is_labelled
            + l1_penalty * smooth_abs.sum()
            + dense_weights @ dense_weights / 2
        )
        word_gradient = (
            matrix.spread(error, num_words) + l1_penalty * word_weights / smooth_abs
        )
        return (
            loss,
            np.concatenate([word_gradient, error @ dense + dense_weights]) * scale,
        )

    word_weights, dense_weights = np.split(
        minimize(objective, len(scale)) * scale, [num_words]
    )
    vocabulary_weights = np.zeros(len(index_map))
    vocabulary_weights[index_map >= 0] = word_weights
    return CategoryModel(
        vocabulary_weights, dense_weights[:-1], float(dense_weights[-1] + prior)
    )


def _prior_log_odds(labels: np.ndarray) -> float:
    """Return the category's log-odds, smoothed with pseudocounts of 0.1 positive and 0.9 negative."""
    return float(np.log((np.sum(labels == 1) + 0.1) / (np.sum(labels == 0) + 0.9)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
