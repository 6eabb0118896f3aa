"""Tests for the language and toxicity classifiers. All languages and toxic words are synthetic."""

import math
import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from purser.llm import batches, language, toxicity
from tests.llm.corpora import documents, random_text, words
from tests.support import assert_rows_equal, table

HAN_CHARACTERS = [chr(code_point) for code_point in range(0x4E00, 0x4F00)]
LABELLED_SCHEMA = "doc_id long, text string, lang string"
TOXIC_WORDS = ("zorqt", "zorqtish", "wuxvy", "quzzrü")


def char_ngrams(text):
    padded = " ".join(["", *text.lower().replace(",", " ").split(), ""])
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    train_rows = [
        (0, "Abba, dab", "x"),
        (0, "Abba, dab", "x"),
        (1, "bad cäb", "y"),
        (2, "cc", None),
        (None, "ba", "y"),
    ]
    train_df = documents(spark, train_rows, LABELLED_SCHEMA)
    model = language.train_language_model(
        train_df, max_order=3, bucket_bits=20, smoothing=2
    )

    def joint_likelihood(text, lang):
        lang_samples = [sample for _, sample, label in train_rows if label == lang]
        counts = Counter(
            ngram for sample in lang_samples for ngram in char_ngrams(sample)
        )
        return len(lang_samples) * math.prod(
            (counts[ngram] + 2) / (counts.total() + 2 * 2**20)
            for ngram in char_ngrams(text)
        )

    texts = ["ab", "CÄB  bad", "a", "q"]
    expected = []
    for text in texts:
        best_lang = max("xy", key=lambda lang: joint_likelihood(text, lang))
        expected.append(
            (
                text,
                best_lang,
                joint_likelihood(text, best_lang)
                / (joint_likelihood(text, "x") + joint_likelihood(text, "y")),
            )
        )
    predictions_df = language.identify_language(documents(spark, texts), model)
    assert_rows_equal(predictions_df.select("text", "lang_pred", "score"), expected)


def test_identifies_language_of_unseen_texts_and_returns_und_without_letters(spark):
    rng = random.Random(7)
    alphabets = {
        "la": "abcdefgh",
        "lb": "defghijk",
        "ru": "абвгдеж",
        "zh": "一二三四五",
    }
    rows = [
        (n, random_text(rng, 20, alphabets[lang]), lang)
        for n, lang in enumerate(rng.choices(list(alphabets), k=300))
    ]
    model = language.train_language_model(
        documents(spark, [*rows[:200], (1, None, "la"), (2, "", "lb")], LABELLED_SCHEMA)
    )
    mixed_language_row = (
        None,
        random_text(rng, 5000, alphabets["la"])
        + " "
        + random_text(rng, 100_000, alphabets["ru"]),
        "ru",
    )
    test_rows = [
        *rows[200:],
        rows[200],
        mixed_language_row,
        (3, None, "und"),
        (4, "", "und"),
        (5, "12 😀 ×!", "und"),
    ]
    predictions = language.identify_language(
        documents(spark, test_rows, LABELLED_SCHEMA), model
    ).collect()
    assert len(predictions) == len(test_rows)
    assert all(
        row.lang_pred == row.lang and (row.score > 0.9) == (row.lang != "und")
        for row in predictions
    )


def test_language_model_breaks_ties_alphabetically_and_handles_empty_input(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    docs_df = documents(spark, ["same"])
    tied_model = language.train_language_model(
        documents(spark, [(0, "same", "b"), (1, "same", "a")], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        language.identify_language(docs_df, tied_model).select("lang_pred", "score"),
        [("a", 0.5)],
    )
    assert_rows_equal(language.identify_language(empty_df, tied_model), [])
    empty_model = language.train_language_model(empty_df)
    assert_rows_equal(
        language.identify_language(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)],
    )


@pytest.fixture(scope="module")
def forum():
    """Return (text, ground-truth label) pairs in which every fifth text is toxic."""
    rng = random.Random(8)
    vocabulary = words(rng, 400)

    def generate_post(is_toxic):
        tokens = rng.choices(vocabulary, k=30) + rng.choices(
            TOXIC_WORDS, k=2 * is_toxic
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    return [
        (generate_post(index % 5 == 0), int(index % 5 == 0)) for index in range(1500)
    ]


@pytest.fixture(scope="module")
def model(spark, forum):
    positives_df = table(
        spark,
        "doc_id long",
        [(n,) for n in range(0, 1000, 15)] + [(0,), (None,), (99_999,)],
    )
    docs_df = documents(
        spark, [*(text for text, _ in forum[:1000]), None, "", (None, "no id")]
    )
    return toxicity.train_toxicity_model(
        docs_df, positives_df, 0.2, toxicity.TrainingConfig(max_examples=600)
    )


def test_classifies_unseen_texts_with_a_third_of_positives_labelled(
    spark, forum, model
):
    scored_df = toxicity.score_toxicity(
        documents(spark, [text for text, _ in forum[1000:]]), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        enumerate(label for _, label in forum[1000:]),
    )


def test_scores_edge_case_texts_without_truncation(spark, forum, model):
    long_text = (forum[1][0] + " ") * 4000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, long_text + "“ZORQT!”"),
        (None, "Wuxvy."),
        (None, "Wuxvy."),
    ]
    invalid_utf8_df = spark.range(6, 7).select("id", unhex(lit("61FF")).cast("string"))
    docs_df = documents(spark, rows).select("doc_id", "text").union(invalid_utf8_df)
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows if row.predicted) == {
        5: 1,
        None: 2,
    }
    assert len(scored_rows) == 8 and all(0 <= row.score <= 1 for row in scored_rows)


def test_class_prior_determines_whether_ambiguous_term_is_toxic():
    """A term in all positives and 20% of unlabelled texts is toxic if the prior implies over half of that 20% is."""
    positive = toxicity.DocumentTermMatrix(50, np.arange(50), np.zeros(50, int))
    unlabelled = toxicity.DocumentTermMatrix(1000, np.arange(200), np.zeros(200, int))
    for prior, is_toxic in ((0.05, False), (0.18, True)):
        weights, bias = toxicity.minimise_risk(positive, unlabelled, 1, prior)
        assert bias < 0 and (weights[0] + bias > 0) == is_toxic


def test_negative_class_risk_is_clamped_at_zero():
    """Terms that occur only in labelled positives would drive the unbiased risk estimate down to -prior."""
    positive = toxicity.DocumentTermMatrix(20, np.arange(20), np.arange(20))
    unlabelled = toxicity.DocumentTermMatrix(100, np.zeros(0, int), np.zeros(0, int))
    weights, bias = toxicity.minimise_risk(positive, unlabelled, 20, 0.3)
    assert (
        1 / (1 + np.exp(-bias)) - 0.3 * np.mean(1 / (1 + np.exp(-bias - weights)))
        > -0.05
    )


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_scores_fall_back_to_prior_without_labelled_positives(spark, texts, caplog):
    docs_df = documents(spark, texts)
    model = toxicity.train_toxicity_model(
        docs_df, table(spark, "doc_id long", []), 0.25
    )
    assert_rows_equal(
        toxicity.score_toxicity(docs_df, model).select("score", "predicted"),
        [(0.25, 0)] * len(texts),
    )
    assert "no model was fitted" in caplog.text


def test_toxicity_scores_match_reference_implementation(spark, forum):
    texts = [text for text, _ in forum[:600]]
    positive_ids = range(0, 600, 10)
    prior = 0.2
    config = toxicity.TrainingConfig(steps=30)

    def extract_terms(text):
        """Map each word and prefix to the word that follows its first occurrence."""
        terms, tokens = {}, text.split()
        for word, next_word in zip(tokens, [*tokens[1:], None]):
            terms = {
                term: next_word
                for term in (
                    f"{word} ",
                    *(word[:n] for n in (4, 5, 6) if len(word) >= n),
                )
            } | terms
        return terms

    def is_informative(term):
        contexts = [doc_terms[n][term] for n in positive_ids if term in doc_terms[n]]
        doc_freq = sum(term in terms for terms in doc_terms)
        cells = (len(contexts), 0.1), (doc_freq - len(contexts), 0.9)
        log_likelihood_ratio = sum(
            count * math.log(count / doc_freq / expected_rate)
            for count, expected_rate in cells
            if count
        )
        is_mostly_toxic = prior * len(contexts) / doc_freq / 0.1 > (1 + prior) / 2
        return (
            len(set(contexts)) >= 3
            and log_likelihood_ratio * len(set(contexts)) / len(contexts) >= 8
            and is_mostly_toxic
        )

    doc_terms = list(map(extract_terms, texts))
    selected_terms = list(
        filter(is_informative, set().union(*(doc_terms[n] for n in positive_ids)))
    )
    matrix = np.array(
        [[*(term in terms for term in selected_terms), 1] for terms in doc_terms], float
    )

    def compute_risks(weights):
        scores = 1 / (1 + np.exp(-matrix @ weights))
        negative_risk = scores.mean() - prior * scores[positive_ids].mean()
        return np.array(
            [
                prior * (1 - scores[positive_ids]).mean()
                + negative_risk
                + config.penalty * weights @ weights / 2,
                -negative_risk,
            ]
        )

    weights, first_moment, second_moment = (
        np.append(np.zeros(len(selected_terms)), math.log(prior / (1 - prior))),
        0,
        0,
    )
    for step in range(1, config.steps + 1):
        # Complex-step differentiation gives the exact gradient without an analytic formula.
        gradient = np.array(
            [
                compute_risks(weights + 1e-30j * unit).imag[
                    int(compute_risks(weights)[1] > 0)
                ]
                * 1e30
                for unit in np.eye(len(weights))
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.1 * first_moment / (1 - 0.9**step) / np.sqrt(
            second_moment / (1 - 0.999**step)
        )
        weights[:-1] = weights[:-1].clip(min=0)
    docs_df = documents(spark, texts)
    model = toxicity.train_toxicity_model(
        docs_df, table(spark, "doc_id long", zip(positive_ids)), prior, config
    )
    expected = enumerate((1 / (1 + np.exp(-matrix @ weights))).tolist())
    assert len(model.terms) == len(selected_terms) > 5
    assert_rows_equal(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "score"),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "letters, sizes", [(HAN_CHARACTERS, (2, 3)), (string.ascii_lowercase, (5, 7))]
)
def test_detects_toxic_words_in_text_without_spaces(spark, letters, sizes):
    rng = random.Random(9)
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(404)
    ]
    posts = [
        rng.choices(vocabulary[4:], k=30)
        + rng.choices(vocabulary[:4], k=2 * (n % 5 == 0))
        for n in range(1500)
    ]
    docs_df = documents(spark, ["".join(rng.sample(post, len(post))) for post in posts])
    positives_df = table(spark, "doc_id long", zip(range(0, 1000, 15)))
    model = toxicity.train_toxicity_model(
        docs_df.where("doc_id < 1000"), positives_df, 0.2
    )
    scored_df = toxicity.score_toxicity(docs_df.where("doc_id >= 1000"), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(scored_df, [(n, int(n % 5 == 0)) for n in range(1000, 1500)])


@pytest.mark.parametrize("slice_bytes", [3, 100])
def test_chunking_does_not_change_terms_or_ngrams(monkeypatch, slice_bytes):
    rng = random.Random(slice_bytes)
    hasher = language.NgramHasher(4, 12)
    fragments = [
        " ",
        ", ",
        "?" * 150,
        "Wörter",
        "ab",
        "LONG" * 7,
        "x" * 200,
        "一二三",
        "😀",
        "𠀀",
    ]
    texts = pa.array(
        [
            "",
            "!" * 300,
            "a",
            *("".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(8)),
        ]
    )

    def extract_features():
        rows = (
            buckets
            for chunk in batches.iter_letter_chunks(texts)
            for buckets, _ in hasher.sparse_rows(chunk)
        )
        first_occurrences = pa.Table.from_batches(
            toxicity._extract_first_occurrences([pa.record_batch({"text": texts})])
        )
        return np.bincount(np.concatenate(list(rows)))[: 2**12].tolist(), sorted(
            zip(*first_occurrences.to_pydict().values())
        )

    expected = extract_features()
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    assert extract_features() == expected


def test_scoring_long_text_uses_bounded_memory():
    texts = pa.array(["some words " * 1_500_000 + "一二三" * 500_000])
    hasher = language.NgramHasher(4, 8)
    tracemalloc.start()
    try:
        language.LanguageModel(hasher, ("x",), np.zeros(1), np.zeros((1, 257))).predict(
            texts
        )
        toxicity._build_term_matrix(texts, pd.Index([1]))
        assert tracemalloc.get_traced_memory()[1] < 100 * batches.SLICE_BYTES
    finally:
        tracemalloc.stop()


def test_many_languages_keep_bucket_count_or_raise_if_too_large_to_broadcast(spark):
    docs_df = documents(
        spark, [(n, chr(0x4E00 + n), f"l{n}") for n in range(176)], LABELLED_SCHEMA
    )
    assert language.train_language_model(docs_df).log_probabilities.shape == (
        176,
        2**17 + 1,
    )
    with pytest.raises(ValueError, match="too many to broadcast"):
        language.train_language_model(docs_df, bucket_bits=20)
