"""A toxicity classifier trained by positive-unlabelled (PU) learning, which needs no negative examples.

The unlabelled data is a mixture with a known toxic fraction, the class prior. The loss on negatives is therefore the
loss on the mixture minus the prior times the loss on positives. The non-negative risk estimator of Kiryo, Niu,
du Plessis and Sugiyama (2017) keeps that difference from going below zero, which would otherwise lead to overfitting.

Spark computes document frequencies over the full corpus to select the terms that distinguish confirmed toxic
documents. Their weights are then fitted in NumPy on a sample of bounded size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    xxhash64,
)

from purser.llm.batches import (
    HASH_MULTIPLIER,
    SPACE,
    LetterChunk,
    frugal,
    iter_letter_chunks,
    ranges,
    sorted_distinct,
    iter_text_slices,
)
from purser.llm.corpus import UNSPACED_SCRIPT_RANGES, unicode_text
from purser.llm.shuffles import bloom_filter_rows
from purser.workspace import stage

log = logging.getLogger(__name__)

# Terms are whole words plus their prefixes of these lengths, a language-agnostic approximation of stemming.
STEM_LENGTHS = (4, 5, 6)

# Longer tokens, and tokens in scripts without spaces, may contain many words, so their character n-grams are terms too.
MAX_WORD_LETTERS = 24
MAX_GRAM_LETTERS = 5

# Number of bits for feature hashing. No term is ever dropped, and the hash space bounds the size of any term list that
# is collected or broadcast.
FEATURE_BITS = 26


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    A term is a candidate if it occurs in at least `min_contexts` distinct contexts in confirmed documents. Candidates
    are counted over the full corpus and selected if their evidence, a log-likelihood ratio, is at least
    `min_evidence`. Weights are fitted on at most `max_examples` confirmed and `max_examples` unlabelled documents.
    """

    min_contexts: int = 3
    min_evidence: float = 8.0
    max_examples: int = 100_000
    steps: int = 400
    learning_rate: float = 0.1
    penalty: float = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary hashed term features. Weights are non-negative, so filler never lowers a score."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Return the toxicity score of the full text, from 0 to 1. Null and empty texts get the minimum score."""

        @arrow_udf("double")
        @frugal
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pd.Index(self.terms)
            for texts in batches:
                yield pa.array(
                    _sigmoid(
                        _build_term_matrix(texts, vocabulary).times(self.weights)
                        + self.bias
                    )
                )

        return score_texts(unicode_text(column))


class DocumentTermMatrix(NamedTuple):
    """A sparse binary document-term matrix in COO format: the row count and the indices of the non-zero entries."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of term weights."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows)


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text), using the documents listed in `confirmed` (doc_id) as positives.

    `prior` is the toxic fraction of all `docs`, and `confirmed` should be a representative sample of that fraction.
    Null text is treated as empty and rows with a null ID are unlabelled. Duplicate documents are each counted, while
    duplicate confirmations count once. If there are no confirmed documents or no discriminative terms, a warning is
    logged and the model predicts the prior for every text. Extra columns are ignored.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, not {prior}")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    corpus = docs.select("doc_id", unicode_text().alias("text"))
    confirmed_ids = confirmed.select("doc_id")
    confirmed_ids = confirmed_ids.withColumn(
        "doc_id", col("doc_id").cast(corpus.schema["doc_id"].dataType)
    )
    toxic = stage(
        bloom_filter_rows(corpus, confirmed_ids, "doc_id").join(
            confirmed_ids, "doc_id", "left_semi"
        )
    )
    n_toxic, n_corpus = toxic.count(), corpus.count()
    terms = _select_discriminative_terms(
        toxic, corpus, n_toxic / max(n_corpus, 1), prior, training
    )
    if not len(terms):
        log.warning(
            "no model was fitted: no term sets the %d confirmed texts apart, so all score the prior",
            n_toxic,
        )
        return ToxicityModel(terms, np.zeros(0), _logit(prior))
    positive = _sample_term_matrix(toxic, n_toxic, terms, training.max_examples)
    unlabelled = _sample_term_matrix(corpus, n_corpus, terms, training.max_examples)
    return ToxicityModel(
        terms, *minimise_risk(positive, unlabelled, len(terms), prior, training)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity `score` of each row's `text` and a `predicted` label: 1 if the score is at least 0.5, else 0.

    Texts are processed in chunks of bounded size and never truncated. Existing `score` and `predicted` columns are
    overwritten; all rows and other columns are preserved.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def minimise_risk(
    positive: DocumentTermMatrix,
    unlabelled: DocumentTermMatrix,
    n_terms: int,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk under the sigmoid loss with Adam, and return the weights and bias.

    risk = prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) - prior * loss(positive as clean))

    When the second term goes below zero, the step performs gradient ascent on that term instead of descent on the risk.
    """

    def loss_as_clean(sample: DocumentTermMatrix) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient for the clean label. The loss for the toxic label is 1 - loss."""
        scores = _sigmoid(sample.times(parameters[:-1]) + parameters[-1])
        logit_gradients = scores * (1 - scores) / sample.n_rows
        return scores.mean(), np.append(
            np.bincount(sample.columns, logit_gradients[sample.rows], n_terms),
            logit_gradients.sum(),
        )

    parameters = np.append(np.zeros(n_terms), _logit(prior))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, training.steps + 1):
        positive_loss, positive_gradient = loss_as_clean(positive)
        unlabelled_loss, unlabelled_gradient = loss_as_clean(unlabelled)
        clean_gradient = unlabelled_gradient - prior * positive_gradient
        if unlabelled_loss >= prior * positive_loss:
            gradient = (
                clean_gradient
                - prior * positive_gradient
                + training.penalty * parameters
            )
        else:
            gradient = -clean_gradient
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        parameters -= (
            training.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        parameters[:-1].clip(min=0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _iter_term_occurrences(
    chunk: LetterChunk,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (positions, feature IDs, right contexts) per term type, for terms that start in the chunk's `own` range.

    A word's hash is the sum of its code points, each multiplied by a random value for its position in the word. All
    word and stem hashes can therefore be computed as differences of a single prefix sum.
    """

    def select_owned(
        positions: np.ndarray, hashes: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        owned = slice(*positions.searchsorted([chunk.own.start, chunk.own.stop]))
        features = hashes[owned].view(np.uint64) * HASH_MULTIPLIER >> 64 - FEATURE_BITS
        return positions[owned], features.view(np.int64), contexts[owned]

    code_points = np.pad(chunk.points, (1, 2), constant_values=SPACE)
    spaces = np.flatnonzero(code_points == SPACE)
    gaps = np.diff(spaces, append=len(code_points))
    multipliers = np.random.PCG64(0).random_raw(64).view(np.int64)
    prefix_sums = np.cumsum(
        multipliers.take(np.arange(len(code_points)) - np.repeat(spaces, gaps) & 63)
        * code_points
    )

    starts = spaces[gaps > 1]
    lengths = gaps[gaps > 1] - 1
    word_hashes = ~(
        prefix_sums[starts + lengths.clip(max=MAX_WORD_LETTERS)] - prefix_sums[starts]
    )
    contexts = np.where(
        np.roll(starts, -1) == starts + lengths + 1, np.roll(word_hashes, -1), 0
    )
    contexts *= lengths <= MAX_WORD_LETTERS
    yield select_owned(starts, word_hashes, contexts)
    for length in STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= length)
        yield select_owned(
            starts[eligible],
            prefix_sums[starts[eligible] + length] - prefix_sums[starts[eligible]],
            contexts[eligible],
        )

    maybe_unspaced = np.flatnonzero(code_points >= UNSPACED_SCRIPT_RANGES[0][0])
    needs_ngrams = lengths > MAX_WORD_LETTERS
    unspaced = maybe_unspaced[
        (np.array(UNSPACED_SCRIPT_RANGES) + [0, 1])
        .ravel()
        .searchsorted(code_points[maybe_unspaced], "right")
        % 2
        == 1
    ]
    needs_ngrams[starts.searchsorted(unspaced) - 1] = True
    positions = ranges(starts[needs_ngrams], lengths[needs_ngrams])
    ngram_hashes = np.zeros(len(positions), np.int64)
    for length in range(1, MAX_GRAM_LETTERS + 1):
        in_word = code_points[positions + length] != SPACE
        positions = positions[in_word]
        ngram_hashes = (
            ngram_hashes[in_word]
            + multipliers[-length] * code_points[positions + length]
        )
        yield select_owned(
            positions,
            ngram_hashes,
            code_points[positions + length + 1].astype(np.int64) << 32
            | code_points[positions + length + 2],
        )


def _positions_to_rows(chunk: LetterChunk, positions: np.ndarray) -> np.ndarray:
    return chunk.first_row + chunk.starts.searchsorted(positions, "right") - 1


def _build_term_matrix(texts: pa.Array, vocabulary: pd.Index) -> DocumentTermMatrix:
    coord_arrays = [np.zeros(0, np.int64)]
    for chunk in iter_letter_chunks(texts):
        for positions, terms, _ in _iter_term_occurrences(chunk):
            columns = vocabulary.get_indexer(terms)
            coord_arrays.append(
                sorted_distinct(
                    _positions_to_rows(chunk, positions[columns >= 0]) << 32
                    | columns[columns >= 0]
                )
            )
    packed_coords = sorted_distinct(np.concatenate(coord_arrays))
    return DocumentTermMatrix(
        len(texts), packed_coords >> 32, packed_coords & 0xFFFFFFFF
    )


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct terms, along with the right context of each term's first occurrence."""
    for batch in batches:
        for _, chunks in groupby(
            iter_letter_chunks(batch["text"]), attrgetter("first_row")
        ):
            seen_terms = None
            for chunk in chunks:
                positions, terms, contexts = map(
                    np.concatenate, zip(*_iter_term_occurrences(chunk))
                )
                is_first = ~pd.Index(
                    _positions_to_rows(chunk, positions) << 32 | terms
                ).duplicated()
                if seen_terms is None and chunk.own.stop < len(chunk.points):
                    seen_terms = np.zeros(2**FEATURE_BITS, bool)
                if seen_terms is not None:
                    is_first &= ~seen_terms[terms]
                    seen_terms[terms] = True
                yield pa.record_batch(
                    {
                        "term": terms[is_first].astype(np.int32),
                        "following": contexts[is_first],
                    }
                )


def _document_frequencies(corpus: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return the document frequency (`holders`) of each `term` over the full corpus."""
    broadcast_terms = corpus.sparkSession.sparkContext.broadcast(terms)

    @frugal
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(broadcast_terms.value, np.int64)
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                np.add.at(counts, _build_term_matrix(texts, vocabulary).columns, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"term": broadcast_terms.value[nonzero], "n": counts[nonzero]}
        )

    return (
        corpus.select("text")
        .mapInArrow(count_partition, "term int, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("holders"))
    )


def _select_discriminative_terms(
    toxic: DataFrame,
    corpus: DataFrame,
    confirmed_share: float,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Select terms that are strongly overrepresented in confirmed documents and have a high estimated precision.

    Duplicates of one toxic document would make all of its words look discriminative, so each term's evidence is scaled
    by its ratio of distinct contexts to confirmed documents.
    """
    if not 0 < confirmed_share < 1:
        return np.zeros(0, np.int64)
    occurrences = toxic.select("text").mapInArrow(
        frugal(_extract_first_occurrences), "term int, following long"
    )
    aggregates = count("*").alias("confirmed"), count_distinct("following").alias(
        "contexts"
    )
    candidates = stage(
        occurrences.groupBy("term")
        .agg(*aggregates)
        .where(col("contexts") >= training.min_contexts)
    )
    frequencies = _document_frequencies(
        corpus, candidates.select("term").toArrow()["term"].to_numpy()
    )

    n_confirmed, n_contexts, doc_freq = map(col, ("confirmed", "contexts", "holders"))
    confirmed_rate = n_confirmed / doc_freq
    llr = n_confirmed * F.log(confirmed_rate / confirmed_share)
    llr += (doc_freq - n_confirmed) * F.log(
        greatest(1 - confirmed_rate, lit(1e-300)) / (1 - confirmed_share)
    )
    evidence = llr * n_contexts / n_confirmed
    precision = prior * confirmed_rate / confirmed_share
    is_discriminative = (evidence >= training.min_evidence) & (
        precision > (1 + prior) / 2
    )
    selected = candidates.join(frequencies, "term").where(is_discriminative)
    return np.sort(
        selected.select(col("term").cast("long")).toArrow()["term"].to_numpy()
    )


def _sample_term_matrix(
    docs: DataFrame, n_docs: int, terms: np.ndarray, sample_size: int
) -> DocumentTermMatrix:
    """Build the document-term matrix for a deterministic sample of at most `sample_size` documents."""

    @arrow_udf("array<int>")
    @frugal
    def extract_term_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pd.Index(terms)
        for texts in batches:
            n_rows, rows, columns = _build_term_matrix(texts, vocabulary)
            yield pa.ListArray.from_arrays(
                rows.searchsorted(np.arange(n_rows + 1)), columns.astype("i4")
            )

    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled = docs.withColumn("lot", sample_key).where(
        col("lot") <= (1.1 * sample_size + 100) / n_docs
    )
    featurized = stage(
        sampled.select("lot", extract_term_indices("text").alias("terms"))
    )
    term_lists = (
        featurized.orderBy("lot").limit(sample_size).toArrow()["terms"].combine_chunks()
    )
    return DocumentTermMatrix(
        len(term_lists),
        pc.list_parent_indices(term_lists).to_numpy(),
        term_lists.flatten().to_numpy(),
    )
