"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

The log odds of a text are the sum of a bias, a linear weight per term, and the inner product of the
latent factors of each pair of terms. Pairwise interactions capture what linear weights cannot, such
as a word that is harmless alone but abusive next to a group name. They are computed in linear time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct

from reelmart.llm.arrays import (
    flatten_lists,
    hash_strings,
    sigmoid,
    drop_empty_items,
    sizes_to_offsets,
    apply_text_udf,
    split_words,
)
from reelmart.llm.documents import sample_labelled_docs
from reelmart.session import materialize

TOXICITY_THRESHOLD = 0.5

_SLOT_BITS = 22
_STEM_LENGTH = 5
_BATCH_SIZE = 128
_MIN_STEPS = 150
# Approximate initial norm of a factor vector. Vectors that stay this small have learned nothing.
_FACTOR_INIT_SCALE = 0.04


class TrainingParams(NamedTuple):
    """Hyperparameters for training the factorization machine.

    Training uses at most ``sample_rows`` labelled documents, sampled by a hash of their ids, or
    fewer if they contain more than ``sample_terms`` terms in total. Penalties apply per epoch.
    """

    sample_rows: int = 20_000
    sample_terms: int = 2**24
    rank: int = 4
    passes: int = 2
    weight_step: float = 1.0
    weight_penalty: float = 1.0
    factor_step: float = 0.1
    factor_penalty: float = 5.0
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A trained model: ``bias``, sorted active hash ``slots``, their ``weights`` and ``factors``."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, params: TrainingParams = TrainingParams()
) -> FactorizationMachine:
    """Train a model to predict ``labels_df.toxic`` from ``docs_df.text``, joined on ``doc_id``.

    Null labels are ignored. If there are no labels, the model scores every text as 0.25.
    """
    sample_df = sample_labelled_docs(docs_df, labels_df, "toxic", params.sample_rows)
    terms = apply_text_udf(docs_df.sparkSession, hashed_terms, "array<int>").alias(
        "terms"
    )
    features_df = materialize(sample_df.select("draw", "label", terms))
    sizes = (
        features_df.select("draw", size("terms").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    excess_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > params.sample_terms
    ]
    train_df = (
        features_df.filter(col("draw") < int(excess_draws[0]))
        if len(excess_draws)
        else features_df
    )
    train_table = train_df.toArrow()
    texts = [terms.values.to_numpy() for terms in train_table["terms"]]
    order = np.argsort(train_table["draw"].to_numpy())
    return train_factorization_machine(
        [texts[i] for i in order], train_table["label"].to_numpy()[order], params
    )


def with_toxicity(docs_df: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on each row's full ``text``. No shuffle.

    A null text is treated as empty and scored by the bias alone. All rows and other columns are
    preserved, except that an existing ``toxicity`` column is replaced.
    """
    # The broadcast size is bounded: at most one weight and one factor vector per hash slot.
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            predict_toxicity(
                hashed_terms(texts), FactorizationMachine(*model_broadcast.value)
            )
        )

    return docs_df.withColumn(
        "toxicity", apply_text_udf(docs_df.sparkSession, score_texts, "double")
    )


def drop_toxic(
    docs_df: DataFrame,
    model: FactorizationMachine,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = with_toxicity(docs_df.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("toxicity") < threshold).select("row.*")


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash slots of each text's lowercase words and its longer words' stems.

    Stems are fixed-length prefixes that let the model generalize to rarer inflections. A stem shared
    by several distinct words in a text also activates the adjacent slot, so the model can
    distinguish a family of related insults from a single word that happens to share their prefix.
    """
    vocabulary, doc_indices, word_ids = _extract_distinct_words(texts)
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    hashes = np.column_stack(
        [hash_strings(vocabulary, seed=0), hash_strings(stems, seed=1)]
    )
    slots = (hashes >> 64 - _SLOT_BITS).astype(np.int64)
    is_term = pc.utf8_length(vocabulary).to_numpy()[:, None] > [0, _STEM_LENGTH]

    keys = np.sort(
        (doc_indices[:, None] << _SLOT_BITS | slots[word_ids])[is_term[word_ids]]
    )
    is_duplicate = np.diff(keys, prepend=-1) == 0
    keys = _deduplicate_keys(keys ^ is_duplicate)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _SLOT_BITS).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, (keys % 2**_SLOT_BITS).astype(np.int32))


def predict_toxicity(terms: pa.ListArray, model: FactorizationMachine) -> np.ndarray:
    """Return the predicted toxicity probability for each list of distinct hash slots."""
    slots, doc_indices = flatten_lists(terms)
    feature_ids = (
        pc.index_in(slots, pa.array(model.slots, pa.int32())).fill_null(-1).to_numpy()
    )
    interaction_scale = _compute_interaction_scale(
        pc.list_value_length(terms).to_numpy()
    )
    feature_ids, doc_indices = (
        feature_ids[feature_ids >= 0],
        doc_indices[feature_ids >= 0],
    )
    log_odds, _ = _compute_log_odds(
        model.weights[feature_ids],
        model.factors[:, feature_ids],
        doc_indices,
        interaction_scale,
    )
    return sigmoid(model.bias + log_odds)


def train_factorization_machine(
    texts: list[np.ndarray], is_toxic: np.ndarray, params: TrainingParams
) -> FactorizationMachine:
    """Minimize logistic loss with mini-batch proximal AdaGrad. Each text is an array of hash slots.

    L1 regularization of the weights and L2 regularization of the factors suppress uninformative
    terms, so thousands of harmless terms in a long text do not add up to a high score. Weights are
    non-negative, so padding an insult with harmless words does not cancel it out.
    """
    doc_freqs = np.zeros((2, 2**_SLOT_BITS), np.int32)
    for terms, label in zip(texts, is_toxic):
        doc_freqs[int(label), terms] += 1
    # Drop terms that occur in only one text, since they could only overfit to it.
    slots = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    slot_to_feature = np.full(2**_SLOT_BITS, -1, np.int32)
    slot_to_feature[slots] = np.arange(len(slots))

    rng = np.random.default_rng(params.seed)
    optimizer = _AdaGradOptimizer(
        doc_freqs[:, slots], (is_toxic.sum() + 0.5) / (len(texts) + 2), params, rng
    )
    num_batches = -(-len(texts) // _BATCH_SIZE)
    for _ in range(max(params.passes, _MIN_STEPS // num_batches) if len(slots) else 0):
        for batch in np.array_split(rng.permutation(len(texts)), num_batches):
            sizes = np.array([len(texts[i]) for i in batch])
            feature_ids = slot_to_feature[np.concatenate([texts[i] for i in batch])]
            doc_indices = np.repeat(np.arange(len(batch)), sizes)
            optimizer.step(
                feature_ids[feature_ids >= 0],
                doc_indices[feature_ids >= 0],
                _compute_interaction_scale(sizes),
                is_toxic[batch],
            )

    factors = optimizer.factors * (
        np.linalg.norm(optimizer.factors, axis=0) > 2 * _FACTOR_INIT_SCALE
    )
    is_active = (optimizer.weights != 0) | factors.any(axis=0)
    return FactorizationMachine(
        float(optimizer.bias),
        slots[is_active],
        optimizer.weights[is_active],
        factors[:, is_active],
    )


class _AdaGradOptimizer:
    """Holds the model parameters and their accumulated squared gradients during training."""

    def __init__(
        self,
        uses: np.ndarray,
        prior: float,
        params: TrainingParams,
        rng: np.random.Generator,
    ) -> None:
        clean_counts, toxic_counts = uses
        self.bias = np.log(prior / (1 - prior))
        self.weights = np.zeros(len(clean_counts))
        init_std = _FACTOR_INIT_SCALE / np.sqrt(max(params.rank, 1))
        self.factors = rng.normal(0, init_std, (params.rank, len(clean_counts)))
        self._training = params
        self._uses = clean_counts + toxic_counts
        # Adaptive lasso: scale each term's gradient by how strongly it is associated with a class.
        self._trust = (
            np.log((toxic_counts + 2 * prior) / (clean_counts + 2 - 2 * prior))
            - self.bias
        ) ** 2 / 4
        self._bias_squares = 1.0
        self._weight_squares, self._factor_squares = np.ones((2, len(clean_counts)))

    def step(
        self,
        feature_ids: np.ndarray,
        doc_indices: np.ndarray,
        interaction_scale: np.ndarray,
        is_toxic: np.ndarray,
    ) -> None:
        """Update the parameters on a mini-batch, given each term's feature id and document index."""
        encoded = pc.dictionary_encode(pa.array(feature_ids, pa.int64()))
        unique_ids = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.int64)
        weights = self.weights[unique_ids]
        factors = self.factors.take(unique_ids, axis=1)
        log_odds, factor_sums = _compute_log_odds(
            weights[inverse],
            factors.take(inverse, axis=1),
            doc_indices,
            interaction_scale,
        )
        errors = sigmoid(self.bias + log_odds) - is_toxic
        epoch_fraction = np.bincount(inverse) / self._uses[unique_ids]

        self._bias_squares += errors.sum() ** 2
        self.bias -= (
            self._training.weight_step * errors.sum() / np.sqrt(self._bias_squares)
        )

        gradients = np.bincount(inverse, errors[doc_indices])
        self._weight_squares[unique_ids] += gradients**2
        step_sizes = self._training.weight_step / np.sqrt(
            self._weight_squares[unique_ids]
        )
        updated_weights = weights - step_sizes * gradients * self._trust[unique_ids]
        shrinkage = step_sizes * epoch_fraction * self._training.weight_penalty
        self.weights[unique_ids] = np.maximum(updated_weights - shrinkage, 0)

        scaled_errors = (errors * interaction_scale)[doc_indices]
        gradients = _sum_by_group(
            inverse,
            scaled_errors * factor_sums.take(doc_indices, axis=1),
            len(unique_ids),
        )
        gradients = gradients - factors * np.bincount(inverse, scaled_errors)
        self._factor_squares[unique_ids] += (gradients**2).sum(axis=0)
        step_sizes = self._training.factor_step / np.sqrt(
            self._factor_squares[unique_ids]
        )
        shrinkage = step_sizes * epoch_fraction * self._training.factor_penalty
        self.factors[:, unique_ids] = (factors - step_sizes * gradients) / (
            1 + shrinkage
        )


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase alphanumeric vocabulary and distinct (document index, word id) pairs."""
    words = split_words(texts)
    encoded_words = pc.dictionary_encode(words.values)
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_words.dictionary), r"[^\pL\pM\pN]+"
    )
    tokens = drop_empty_items(flatten_lists(parts))
    encoded_tokens = pc.dictionary_encode(tokens.values)
    offsets = sizes_to_offsets(np.bincount(tokens.owners, minlength=len(parts)))
    token_ids_by_word = pa.LargeListArray.from_arrays(offsets, encoded_tokens.indices)
    occurrences = flatten_lists(token_ids_by_word.take(encoded_words.indices))
    pair_keys = _deduplicate_keys(
        words.owners[occurrences.owners] << 32 | occurrences.values.to_numpy()
    )
    return encoded_tokens.dictionary, pair_keys >> 32, pair_keys & 2**32 - 1


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) > 0]


def _compute_interaction_scale(term_counts: np.ndarray) -> np.ndarray:
    """Return each text's interaction scale, which dampens the quadratic growth in term pairs."""
    return 1 / np.sqrt(np.maximum(term_counts, 1))


def _compute_log_odds(
    weights: np.ndarray,
    factors: np.ndarray,
    doc_indices: np.ndarray,
    interaction_scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log odds, excluding the bias, and the sum of its factor vectors."""
    factor_sums = _sum_by_group(doc_indices, factors, len(interaction_scale))
    self_interactions = np.bincount(
        doc_indices, np.einsum("ij,ij->j", factors, factors), len(interaction_scale)
    )
    interactions = ((factor_sums**2).sum(axis=0) - self_interactions) / 2
    return (
        np.bincount(doc_indices, weights, len(interaction_scale))
        + interaction_scale * interactions,
        factor_sums,
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.reshape(
        [np.bincount(group_ids, row, num_groups) for row in values],
        (len(values), num_groups),
    )
