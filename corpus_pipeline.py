"""Turn raw documents into token files: filter toxicity, near duplicates and benchmark contamination, mix, and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. All but the last return rows of `documents`. From the second stage on, ids are deduplicated by
`purser.llm.corpus.deduplicate_by_id`. Texts are never truncated, other columns pass through, and empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from purser.llm import mixing
from purser.llm.corpus import deduplicate_by_id
from purser.llm.decontamination import find_shared_passages
from purser.llm.near_dedup import find_near_duplicates
from purser.llm.queries import export_tokens, fit_toxicity, compute_mix_targets
from purser.llm.shuffles import bloom_anti_join
from purser.session import build_session
from purser.sources.store import StoredTable
from purser.sources.tables import read_table
from purser.workspace import new_output_location, release_staged, stage

# Mixed documents have no ordering column. This `doc_id` metadata key holds the location of the table with their order.
SCHEDULE_TABLE = "mix_schedule"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a model trained on these documents and their confirmed labels.

    Null and empty texts, null ids and duplicate rows are scored like any other row.
    """
    return docs.filter(
        fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score() < 0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster sharing 80% of its five-word shingles. Texts with no words are all kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    contaminated = find_shared_passages(
        docs, read_table(spark, sf_dir, "benchmark")
    ).held
    return _exclude_documents(docs, contaminated.select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document zero to three times according to the source mix.

    The schedule positions of the copies are written to shared storage, and the result's metadata records their
    location; see `SCHEDULE_TABLE`. Documents with no words are never sampled, and those with no source are treated as
    a separate source.
    """
    docs = deduplicate_by_id(docs)
    sizes = mixing.document_sizes(docs)
    copies = mixing.select_whole_documents(
        sizes, mixing.build_mix_schedule(sizes, compute_mix_targets(sizes))
    )
    table = StoredTable(spark, new_output_location(spark))
    aggregations = count("*").alias("n"), sort_array(collect_list("place")).alias(
        "places"
    )
    schedule = table.write(copies.groupBy("doc_id").agg(*aggregations))
    # The schedule grows with the corpus, so force a sort-merge join rather than a broadcast.
    repeated = (
        _wrap_rows_in_struct(docs)
        .join(schedule.hint("merge"), "doc_id")
        .selectExpr("document", "explode(sequence(1, n))")
    )
    return repeated.select("document.*").withMetadata(
        "doc_id", {SCHEDULE_TABLE: table.location}
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files in mix order, and return an index of each row's position in those files.

    Rows with no schedule, or no position in it, come first, ordered by id. A null or empty text is encoded as just the
    end-of-text token.
    """
    rows = docs.select("doc_id", "text")
    sort_columns = ["doc_id"]
    if schedule_location := docs.schema["doc_id"].metadata.get(SCHEDULE_TABLE):
        copy_number = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        scheduled = rows.join(
            StoredTable(spark, schedule_location).read().hint("merge"), "doc_id", "left"
        )
        rows = scheduled.withColumn("place", try_element_at("places", copy_number))
        sort_columns = ["place", "doc_id"]
    return export_tokens(rows, output or new_output_location(spark), sort_columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write) = STAGES
    for _, transform in transform_stages:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        release_staged(previous_docs)
    return write(spark, docs, sf_dir, output)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to its id, to avoid column name collisions in joins."""
    return docs.select(col("doc_id").cast("long"), struct("*").alias("document"))


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = stage(rejected.select(col("doc_id").cast("long")))
    return bloom_anti_join(_wrap_rows_in_struct(docs), rejected_ids, "doc_id").select(
        "document.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="the folder that holds the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output",
        help="the shared folder for the token files, their manifest and their index",
    )
    options = parser.parse_args()
    session = build_session("corpus pipeline")
    StoredTable(session, f"{options.output}/index").write(
        run(session, options.data_dir, options.output)
    )
