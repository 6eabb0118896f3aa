import hashlib
import re
import zlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, when

from purser.llm import queries
from purser.llm.corpus import is_held_out
from purser.llm.encoding import Vocabulary
from tests.llm import (
    test_near_dedup,
    test_packing,
    test_secret_scan,
    test_token_files,
    test_warc,
)
from tests.support import assert_rows_equal, run_duckdb, statement_of


@pytest.fixture(scope="module")
def texts(typical_data):
    return dict(
        run_duckdb(
            typical_data, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.mark.parametrize("query", list(filter(statement_of, queries.QUERIES)))
def test_results_match_reference_sql(spark, typical_data, query):
    result = query(spark, typical_data)
    expected = run_duckdb(typical_data, statement_of(query))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_near_duplicates_match_reference(spark, typical_data, texts):
    assert_rows_equal(
        queries.near_copies(spark, typical_data),
        test_near_dedup.reference_near_dedup(texts, 2),
    )


def test_warc_index_matches_reference(spark, small_data):
    pages = dict(run_duckdb(small_data, "SELECT page_id, html FROM pages").fetchall())
    assert_rows_equal(
        queries.warc_round_trip(spark, small_data), test_warc.reference_index(pages)
    )


def test_secret_findings_match_reference(spark, typical_data, texts):
    def build_expected_row(doc_id, findings):
        counts = [
            sum(kind == target_kind for kind, _, _ in findings)
            for target_kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    rows = [
        build_expected_row(doc_id, test_secret_scan.reference_secret_scan(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.secret_findings(spark, typical_data).drop("spans"), rows)


def test_token_sequences_match_reference_tokenizer(spark, typical_data, texts):
    encode = test_token_files.make_reference_encoder(
        Vocabulary.load(queries.TOKENIZER_FILE)
    )
    rows = []
    start = 0
    for doc_id, text in texts.items():
        ids = [*encode(text), 2]
        rows.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
            )
        )
        start += len(ids)
    assert_rows_equal(queries.token_sequences(spark, typical_data), rows)


def test_packed_pieces_match_reference_tokenizer_and_waste_less_than_one_sequence(
    spark, typical_data, texts
):
    encode = test_token_files.make_reference_encoder(
        Vocabulary.load(queries.PACKING_TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = b"".join(token.to_bytes(4, "little") for token in [*encode(text), 0])
        pieces = (ids[start : start + 8192] for start in range(0, len(ids), 8192))
        expected += [
            (doc_id, n, 2048 * n, len(piece) // 4, zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    rows = queries.packed_pieces(spark, typical_data).collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    assert (
        sum(
            2048 - length
            for length in test_packing.validated_sequence_lengths(rows, 2048)
        )
        < 2048
    )


def test_edited_conversations_are_well_formed(spark, typical_data):
    edits = (
        queries.conversation_edits(spark, typical_data)
        .orderBy("conv_id", "step")
        .collect()
    )
    assert len(edits) == len(run_duckdb(typical_data, "FROM conversations"))
    for _, rows in groupby(edits, lambda row: row.conv_id):
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(row.role[0] for row in rows if row.edit != "D")
        )


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, typical_data
):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = {
        doc_id for (doc_id,) in run_duckdb(typical_data, exact_match_sql).fetchall()
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, typical_data).collect()
        if row.contaminated
    }
    assert expected and expected <= flagged and len(flagged) < 1.5 * len(expected)


def test_source_mix_preserves_corpus_size(spark, typical_data):
    corpus_size, sampled_size = (
        queries.source_mix(spark, typical_data)
        .selectExpr("sum(size)", "sum(taken)")
        .first()
    )
    assert abs(corpus_size - sampled_size) <= 10


@pytest.mark.parametrize(
    "query, column, truth, least",
    [
        (
            queries.toxicity_scores,
            "predicted",
            "SELECT doc_id, toxic FROM labels",
            0.95,
        ),
        (
            queries.document_languages,
            "lang_pred",
            "SELECT doc_id, lang FROM documents",
            0.99,
        ),
    ],
)
def test_held_out_accuracy(spark, typical_data, texts, query, column, truth, least):
    rows = query(spark, typical_data).collect()
    labels = dict(run_duckdb(typical_data, truth).fetchall())
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in texts
    }
    is_correct = [
        row[column] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= least * len(is_correct)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_scores(spark, typical_data, tmp_path, query):
    for name, column, wrong_label_expr in (
        ("documents", "lang", "'made up'"),
        ("labels", "toxic", "1 - toxic"),
    ):
        df = spark.read.parquet(f"{typical_data}/{name}.parquet")
        mislabeled_df = df.withColumn(
            column, when(is_held_out(), expr(wrong_label_expr)).otherwise(col(column))
        )
        mislabeled_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, typical_data))
