"""End-to-end tests for the corpus pipeline. The corpus, its toxic term and the benchmark are all synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from purser.llm import mixing
from purser.llm.queries import compute_mix_targets
from purser.workspace import stage
from tests.llm.corpora import documents, random_text, substituted, words
from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, TOXIC = range(120), range(200, 240)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a dataset that exercises every pipeline stage and return its directory."""
    rng = random.Random(10)
    data_dir = tmp_path_factory.mktemp("corpus")
    vocabulary = words(rng, 300)
    benchmark_text = random_text(rng, 25)
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=100)) for doc_id in [*CLEAN, *TOXIC]
    }
    texts |= {doc_id: "zorqt " + texts[doc_id] for doc_id in TOXIC}
    texts |= {
        300: texts[0],
        301: substituted(rng, texts[1], [50]),
        302: substituted(rng, benchmark_text, [6, 18]),
    }
    texts |= {400: None, 401: "", 402: random_text(rng, 20_000)}
    sources = {
        doc_id: "long" if doc_id == 402 else [None, "a", "b"][doc_id % 3]
        for doc_id in texts
    }
    rows = [
        (doc_id, text, None, sources[doc_id], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, "no id", "en", "a", 5)]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 4] + [
        (0, None),
        (None, 1),
    ]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def collect_results_by_stage(spark, docs, data_dir):
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = results[name] = stage(stage_fn(spark, docs, data_dir))
    return results


def test_each_stage_produces_expected_output_and_rerun_is_deterministic(
    spark, corpus, tmp_path
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    *stage_dfs, tokens = collect_results_by_stage(spark, docs, corpus).values()
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert non_toxic == Counter([*CLEAN, 5, None, 300, 301, 302, 400, 401, 402])
    assert deduplicated == Counter([*CLEAN, 302, 400, 401, 402])
    assert decontaminated == Counter([*CLEAN, 400, 401, 402])
    # Sources a, b, long and null get 1/7, 2/7, 3/7 and 1/7 of the 32,000 words, respectively.
    by_source = Counter(row.source for row in stage_dfs[-1].collect())
    assert by_source == {"a": 46, "b": 91, "long": 1, None: 46}
    assert stage_dfs[-1].subtract(docs).isEmpty()
    assert Counter(row.doc_id for row in tokens.collect()) == mixed
    ordered_ids = [row.doc_id for row in tokens.orderBy("start").collect()]
    assert sum(a == b for a, b in zip(ordered_ids, ordered_ids[1:])) < 3
    assert sorted(
        corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    ) == sorted(tokens.collect())
    assert list(tmp_path.glob("*.arrow"))


def test_stages_chain_without_materialization_and_tokens_follow_schedule(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage_fn in corpus_pipeline.STAGES[:3]:
        docs = stage_fn(spark, docs, corpus)
    tokens = corpus_pipeline.write_tokens(
        spark, corpus_pipeline.mix_sources(spark, docs, corpus), corpus
    )
    sizes = mixing.document_sizes(docs)
    scheduled_df = mixing.select_whole_documents(
        sizes, mixing.build_mix_schedule(sizes, compute_mix_targets(sizes))
    )
    assert (
        tokens.orderBy("start").select("doc_id").collect()
        == scheduled_df.orderBy("place").select("doc_id").collect()
    )


def test_documents_without_schedule_are_written_in_id_order(spark, corpus):
    tokens = corpus_pipeline.write_tokens(
        spark, documents(spark, [(5, "b"), (None, None), (2, "a"), (5, "b")]), corpus
    )
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == [None, 2, 5, 5]


def test_every_stage_handles_empty_input(spark, corpus):
    assert all(
        df.isEmpty()
        for df in collect_results_by_stage(
            spark, documents(spark, [], SCHEMA), corpus
        ).values()
    )
