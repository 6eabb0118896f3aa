"""Corpus operators exposed as `(spark, data_dir)` queries with their production settings.

The queries read the tables `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text). Jobs that write data accept an
`output` directory, which defaults to a new location in the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from purser.llm import (
    collocations,
    conversation_repair,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    secret_scan,
    token_files,
    toxicity,
    warc,
)
from purser.llm.corpus import is_held_out, deduplicate_by_id, text_or_empty
from purser.llm.encoding import Vocabulary
from purser.llm.minhash import SimilarityConfig
from purser.sources.tables import read_table
from purser.workspace import new_output_location

# A line that appears in at least this many documents is treated as boilerplate.
BOILERPLATE_MIN_DOCUMENTS = 10

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LAYOUT = token_files.TokenLayout(end_id=2)

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 0


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, then read them back and return the page index."""
    manifest = warc.write_pages(
        read_table(spark, data_dir, "pages"), output or new_output_location(spark)
    )
    return warc.build_page_index(warc.read_records(manifest)).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out fold's texts or labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many documents and return a digest of each document's remaining text."""
    docs = read_table(spark, data_dir, "documents")
    bitmaps = line_dedup.compute_keep_bitmaps(
        docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    cleaned = line_dedup.apply_bitmaps(docs, bitmaps)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, even with a few words changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_mix_targets(sizes)
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    predicted = language.identify_language(docs.select("doc_id", "text"), model)
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the credentials found in each document. `output` stores the scan state; reuse it to scan incrementally."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_versions(
        docs, ["doc_id"], output or new_output_location(spark)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep from each group."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = docs.select("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    return exact_dedup.find_exact_duplicates(docs).join(digests, "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively where their word bigrams have a Jaccard similarity of at least 80%."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return a checksum per document."""
    return export_tokens(
        read_table(spark, data_dir, "documents"),
        output or new_output_location(spark),
        ["doc_id"],
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 2,048-token sequences and return the placement and checksum of each piece."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), vocabulary, PACKING_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the strongest two- to four-word collocations in each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def conversation_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minimum-cost edits that make user and assistant turns alternate in each conversation."""
    return conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )


QUERIES = (
    warc_round_trip,
    toxicity_scores,
    boilerplate_lines,
    benchmark_contamination,
    source_mix,
    document_languages,
    secret_findings,
    exact_copies,
    token_sequences,
    near_copies,
    packed_pieces,
    phrase_collocations,
    conversation_edits,
)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the held-out fold. Negative labels are used only to estimate the class prior."""
    train_labels = (
        labels.select("doc_id", "toxic")
        .filter(~is_held_out() & col("toxic").isin(0, 1))
        .dropna()
        .distinct()
    )
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    return toxicity.train_toxicity_model(
        docs.filter(~is_held_out()), train_labels.filter("toxic = 1"), prior
    )


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute per-source targets for a corpus-sized mix in which no source is repeated more than three times."""
    return mixing.compute_source_targets(
        mixing.assign_cyclic_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    )


def export_tokens(
    docs: DataFrame, output_dir: str, order: Sequence[Column | str]
) -> DataFrame:
    """Write token files and read them back. Returns doc_id, start, n_tokens and the CRC-32 of each document's token ids."""
    token_files.write_token_files(
        docs, output_dir, Vocabulary.load(TOKENIZER_FILE), TOKEN_LAYOUT, order
    )
    token_docs = token_files.read_token_documents(docs.sparkSession, output_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
