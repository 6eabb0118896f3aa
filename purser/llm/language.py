"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every text in Spark. For inference, the log-probability matrix is broadcast and each
task scores batches of texts against it as sparse rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from purser.llm.batches import (
    CONTEXT,
    HASH_MULTIPLIER,
    LetterChunk,
    broadcast_by_value,
    iter_letter_chunks,
)
from purser.llm.corpus import unicode_text

UNDETERMINED_LANGUAGE = "und"

# Maximum size of the matrix to collect and broadcast: 512 MiB, or 512 languages at the default bucket count.
MAX_CELLS = 2**26


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to `max_order` characters into 2^`bits` buckets."""

    max_order: int
    bits: int

    def sparse_rows(
        self, chunk: LetterChunk
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the bucket of the n-gram ending at each character and each text's start offset.

        N-grams that cross a text boundary or end in the chunk's surrounding context are assigned to the padding
        bucket 2^bits, which is ignored in training and scoring.
        """
        code_points, starts, _, core_slice = chunk
        hashes = np.zeros(len(code_points), np.uint64)
        cross_boundary = np.zeros(0, np.int64)
        for offset in range(self.max_order):
            hashes = np.roll(hashes, 1)
            hashes += code_points
            hashes *= HASH_MULTIPLIER
            buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
            buckets[cross_boundary] = buckets[: core_slice.start] = buckets[
                core_slice.stop :
            ] = (2**self.bits)
            yield buckets, starts
            cross_boundary = np.concatenate(
                [cross_boundary, starts[starts + offset < len(code_points)] + offset]
            )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: languages in code point order, their log priors, and a log-probability row per language."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probabilities, with one row per text and one column per language."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for chunk in iter_letter_chunks(texts):
            chunk_scores = scores[chunk.first_row : chunk.first_row + len(chunk.starts)]
            for buckets, starts in self.hasher.sparse_rows(chunk):
                for language_idx, log_probs in enumerate(self.log_probabilities):
                    chunk_scores[:, language_idx] += np.add.reduceat(
                        log_probs.take(buckets), starts
                    )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text as `lang_pred` and its probability as `score`."""
        posteriors = self.posteriors(texts)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        best = pa.array(self.languages).take(posteriors.argmax(axis=1))
        columns = [
            pc.if_else(has_letter, best, UNDETERMINED_LANGUAGE),
            pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame, max_order: int = 4, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full text of every row of `docs` (text, lang) with a non-null language.

    Null and empty texts contribute only to the priors, and duplicate rows are counted each time. With no labelled
    rows, the model has no languages. Counts are pre-aggregated per task, so a dominant language causes no skew.
    Each language uses 2^`bucket_bits` buckets; raises ValueError if the total exceeds `MAX_CELLS`.
    """
    if not 0 < max_order <= CONTEXT:
        raise ValueError(
            f"n-grams have from 1 to {CONTEXT} characters, not {max_order}"
        )
    labelled = docs.filter(col("lang").isNotNull()).select(
        unicode_text().alias("text"), "lang"
    )
    max_languages = MAX_CELLS >> bucket_bits
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, too many to broadcast with {bucket_bits} bucket bits"
        )
    hasher = NgramHasher(max_order, bucket_bits)

    partial = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, hasher),
        "lang string, bucket long, n long",
    )
    totals = partial.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(doc_counts), 2**hasher.bits), smoothing)
    row_indices = pc.index_in(
        totals["lang"], pa.array(doc_counts, pa.string())
    ).to_numpy()
    counts[row_indices, totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    class_counts = np.array(list(doc_counts.values()), float)
    padded_log_probs = np.pad(log_probabilities, ((0, 0), (0, 1)))
    return LanguageModel(
        hasher,
        tuple(doc_counts),
        np.log(class_counts / class_counts.sum()),
        padded_log_probs,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each row's full `text`, and `score`, its posterior probability.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages. Ties
    resolve to the first language. Existing `lang_pred` and `score` columns are overwritten; all rows and other
    columns are preserved.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    load_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(load_model().predict, batches)

    predicted = docs.withColumn("lang_pred", predict(unicode_text()))
    return predicted.withColumns(
        {"lang_pred": col("lang_pred.lang_pred"), "score": col("lang_pred.score")}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    n_buckets = 2**hasher.bits + 1
    counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_letter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets, _ in hasher.sparse_rows(chunk):
                    counts[language.as_py()] += np.bincount(
                        buckets, minlength=n_buckets
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[:-1])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )
