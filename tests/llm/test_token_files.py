import random
from itertools import accumulate

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from purser.llm import encoding
from purser.llm.encoding import Encoder, Vocabulary
from purser.llm.token_files import (
    TokenLayout,
    SequenceFile,
    read_token_documents,
    write_token_files,
)
from tests.llm.corpora import documents, random_text

LAYOUT = TokenLayout(end_id=2, sequence_length=8, sequences_per_batch=4)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "'",
    "s",
    "'ll",
    "a",
    "Z",
    "7",
    "é",
    "×",
    " ",
    " ",
    "\x85",
    "😀",
    "#",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, is_cut", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_reference_tokenizer(monkeypatch, name, is_cut):
    monkeypatch.setattr(encoding, "MAX_MEMO_BYTES", 2000)
    vocabulary = Vocabulary.load(name)
    encoder = Encoder(vocabulary)
    reference_encode = make_reference_encoder(vocabulary)
    assert (vocabulary.token_bytes is not None) == is_cut
    edge_case_texts = st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=25
    ).map("".join)

    @hypothesis.settings(max_examples=400, deadline=None)
    @hypothesis.given(st.lists(edge_case_texts | st.text(), min_size=1))
    def check_token_ids(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == list(map(reference_encode, texts))

    check_token_ids()


def test_documents_and_sequences_round_trip(spark, vocabulary, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(9)
    encode = make_reference_encoder(vocabulary)
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "# #"),
        (-2, "twice"),
        (-2, "twice"),
        (-1, random_text(rng, 5000)),
    ]
    rows += [(doc_id, random_text(rng, rng.randint(1, 9))) for doc_id in range(200)]
    output_dir = str(tmp_path)
    shuffled_df = documents(spark, rng.sample(rows, len(rows)))
    manifest = sorted(
        write_token_files(shuffled_df, output_dir, vocabulary, LAYOUT).collect()
    )
    (tmp_path / "shard-000000-of-a-failed-attempt.arrow").write_bytes(b"ARROW1")

    tokens_by_doc = [[*encode(text), 2] for _, text in rows]
    starts = accumulate(map(len, tokens_by_doc), initial=0)
    stored_rows = read_token_documents(spark, output_dir).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(rows, starts, tokens_by_doc)
    ]

    stream = []
    assert len(manifest) > 1
    for entry in manifest:
        sequences = SequenceFile(entry.path)
        assert (len(sequences), len(stream)) == (entry.n_sequences, entry.first_token)
        for tokens, mask in sequences:
            assert (
                tokens.shape == (8,)
                and tokens.dtype == np.uint16
                and not tokens.flags.owndata
            )
            stream += tokens[mask.to_numpy(zero_copy_only=False)].tolist()
        sequences.close()
    assert stream == [token for doc_tokens in tokens_by_doc for token in doc_tokens]


def test_rerun_overwrites_files_and_large_token_ids_do_not_overflow(
    spark, vocabulary, tmp_path
):
    write_token_files(
        documents(spark, [""]), str(tmp_path), vocabulary, TokenLayout(end_id=70_000)
    )
    assert [
        row.ids for row in read_token_documents(spark, str(tmp_path)).collect()
    ] == [(70_000).to_bytes(4, "little")]
    assert write_token_files(
        documents(spark, []), str(tmp_path), vocabulary, LAYOUT
    ).isEmpty()
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
