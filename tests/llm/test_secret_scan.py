"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import random
import re

import pytest

from purser.llm import secret_scan, shuffles
from purser.llm.secret_scan import (
    BASE_RULES,
    LEDGER_SCHEMA,
    Rule,
    read_ledger,
    scan_versions,
)
from purser.operators.pruning import PAGE_ROWS
from tests.llm.corpora import documents
from tests.support import count_scanned_rows, table

FILE_VERSION_SCHEMA = "path string, commit int, text string"

# Plain-regex equivalents of BASE_RULES: (kind, pattern, capture group, minimum length of that group).
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def reference_secret_scan(text):
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda finding: finding[1])


def findings(scanned_df, *key_columns):
    return {
        tuple(row[name] for name in key_columns): list(map(tuple, row.findings))
        for row in scanned_df.collect()
    }


def test_spans_match_reference(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "TEST0000", "ab01" * 4]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    texts += [
        None,
        "",
        "token=token: notasecret",
        "token=" + "f" * 32,
        "😀 secret=madeupvalue " * 20_000,
    ]
    texts += ["AKIATESTTESTTEST"] * 300
    scanned_df = scan_versions(
        documents(spark, texts), ["doc_id"], str(tmp_path / "ledger"), BASE_RULES
    )
    assert findings(scanned_df, "doc_id") == {
        (doc_id,): reference_secret_scan(text) for doc_id, text in enumerate(texts)
    }


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = ['😀 Token = "madeup00"', "password=madeup0", "secret:" + "f" * 32]
    scanned_df = scan_versions(
        documents(spark, texts), ["doc_id"], str(tmp_path / "ledger")
    )
    expected = {
        (0,): [("assign", 2, 19)],
        (1,): [],
        (2,): [("assign", 0, 39), ("hex", 7, 39)],
    }
    assert findings(scanned_df, "doc_id") == expected


def test_cached_value_spans_are_not_reused_for_full_match_rule(spark, tmp_path):
    docs = documents(spark, ["token=madeupvalue"])
    ledger_path = str(tmp_path / "ledger")
    assign_rule = BASE_RULES[0]
    value_only_rule = Rule(
        assign_rule.kind, assign_rule.pattern, assign_rule.group, assign_rule.min_length
    )
    assert findings(
        scan_versions(docs, ["doc_id"], ledger_path, [value_only_rule])
    ) == {(): [("assign", 6, 17)]}
    assert findings(scan_versions(docs, ["doc_id"], ledger_path, [assign_rule])) == {
        (): [("assign", 0, 17)]
    }


def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    text = "ftp://me:madeup@host -----BEGIN RSA PRIVATE KEY----- ghp_" + "X" * 36
    (spans,) = findings(
        scan_versions(documents(spark, [text]), ["doc_id"], str(tmp_path))
    ).values()
    assert spans == [
        ("url_password", 9, 15),
        ("private_key", 21, 52),
        ("service_token", 53, 93),
    ]


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    digits_rule = Rule("digits", "[0-9]+")
    capitals_rule = Rule("capitals", "[A-Z]+")
    history = [
        ("a", 1, "x 12"),
        ("a", 2, "Y"),
        ("b", 2, "x 12"),
        ("a", 3, "x 12"),
        ("c", 3, "Z 3"),
    ]

    def scan(rows, *rules):
        scanned_df = scan_versions(
            table(spark, FILE_VERSION_SCHEMA, rows),
            ["path", "commit"],
            ledger_path,
            rules,
        )
        n_pairs = sum(
            len(entry.rules) for entry in read_ledger(spark, ledger_path).collect()
        )
        return findings(scanned_df, "path", "commit"), n_pairs

    assert scan(history[:3], digits_rule) == (
        {("a", 1): [("digits", 2, 4)], ("a", 2): [], ("b", 2): [("digits", 2, 4)]},
        2,
    )
    assert scan(history, digits_rule)[1] == 3
    result, n_pairs = scan(history, digits_rule, capitals_rule)
    assert (result["c", 3], n_pairs) == ([("capitals", 0, 1), ("digits", 2, 3)], 6)
    assert scan(history, digits_rule, capitals_rule) == (result, 6)
    result, n_pairs = scan(
        history, Rule("digits", "[0-9]+", min_length=2), capitals_rule
    )
    assert (result["c", 3], result["a", 3], n_pairs) == (
        [("capitals", 0, 1)],
        [("digits", 2, 4)],
        9,
    )


def test_blobs_recorded_in_ledger_are_not_rescanned(spark, tmp_path):
    rule = Rule("digits", "[0-9]+")
    docs = documents(spark, ["12"])
    blob_hash = docs.selectExpr("sha2(text, 256)").first()[0]
    table(spark, LEDGER_SCHEMA, [(blob_hash, [rule.version], [])] * 2).write.parquet(
        str(tmp_path / "ledger")
    )
    assert findings(
        scan_versions(docs, ["doc_id"], str(tmp_path / "ledger"), [rule])
    ) == {(): []}


@pytest.mark.parametrize(
    "filter_words, texts_shuffled", [(shuffles.FILTER_WORDS, 0), (1, 200)]
)
def test_only_texts_with_bloom_filter_hits_are_shuffled(
    spark, tmp_path, monkeypatch, filter_words, texts_shuffled
):
    original_scan = secret_scan._scanned_in_place
    recorded_counts = []

    def scan_spy(*args):
        df = original_scan(*args)
        recorded_counts.append(
            tuple(df.selectExpr("count(text)", "count_if(size(early) > 0)").first())
        )
        return df

    monkeypatch.setattr(secret_scan, "_scanned_in_place", scan_spy)
    monkeypatch.setattr(shuffles, "FILTER_WORDS", filter_words)
    texts = [f"{'x' * (k % 200)} token=madeupvalue" for k in range(1000)]
    scanned_df = scan_versions(
        documents(spark, texts), ["doc_id"], str(tmp_path / "ledger"), BASE_RULES
    )
    assert findings(scanned_df, "doc_id") == {
        (doc_id,): reference_secret_scan(text) for doc_id, text in enumerate(texts)
    }
    assert recorded_counts == [(texts_shuffled, 200 - texts_shuffled)]


def test_small_scan_prunes_most_of_large_ledger(spark, tmp_path, monkeypatch, settings):
    ledger_path = tmp_path / "ledger"
    rules = [Rule("sevens", "7{5}")]
    scan_versions(
        spark.range(200_000).selectExpr("id", "string(id) AS text"),
        ["id"],
        str(ledger_path),
        rules,
    )
    n_files = len(list(ledger_path.glob("*.parquet")))
    original_lookup = secret_scan._entries_of
    rows_read = []

    def lookup_spy(paths, location):
        rows_read.append(
            count_scanned_rows(original_lookup(paths, location)) - paths.count()
        )
        return original_lookup(paths, location)

    monkeypatch.setattr(secret_scan, "_entries_of", lookup_spy)
    settings({"spark.sql.adaptive.enabled": "false"})
    scanned_df = scan_versions(
        documents(spark, ["77777", "new 77777"]), ["doc_id"], str(ledger_path), rules
    )
    assert findings(scanned_df, "doc_id") == {
        (0,): [("sevens", 0, 5)],
        (1,): [("sevens", 4, 9)],
    }
    assert 0 < max(rows_read) <= 2 * n_files * PAGE_ROWS + 1 < 20_000


def test_null_keys_and_duplicate_rows_are_preserved(spark, tmp_path):
    docs = documents(spark, [(None, "1"), (None, "x"), (4, "1"), (4, "1")])
    rows = scan_versions(
        docs, ["doc_id"], str(tmp_path), [Rule("digits", "[0-9]+")]
    ).collect()
    assert sorted((row.doc_id or 0, len(row.findings)) for row in rows) == [
        (0, 0),
        (0, 1),
        (4, 1),
        (4, 1),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        scan_versions(
            documents(spark, []), ["doc_id"], str(tmp_path / "ledger")
        ).collect()
        == []
    )
