"""Near-duplicate clustering with MinHash LSH: banding, Bayesian pruning and exact verification.

Only the connected components are needed, so most pairs within a large cluster are never compared:

1. Documents with identical words are collapsed to one representative.
2. Each representative is compared with one leader, the most central document it shares a bucket with. This resolves
   most of each cluster in linear time.
3. If a bucket contains other large clusters, each of its documents is compared with a pivot. Those near the pivot are
   linked to it and removed from the bucket. Jaccard distance satisfies the triangle inequality, which limits the
   remaining documents they must still be compared with.
4. Pages generated from one template fill buckets without being near duplicates. In such buckets, prefix filtering
   drops a document if its rarest shingles prove that it cannot reach the threshold with any other.
5. In buckets that still contain several clusters, every document outside the largest is compared with all others, in
   tiles of bounded size. No bucket is capped or sampled, so every candidate pair is either tested or already connected.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from purser.llm.batches import rows_to_batches, frugal, map_rows, rebatch_by_key
from purser.llm.components import connected_components
from purser.llm.corpus import deduplicate_by_id, text_or_empty
from purser.llm.minhash import (
    BOTH,
    LEFT,
    RIGHT,
    SimilarityConfig,
    verify_candidate_pairs,
    compute_pivot_overlaps,
    sketch,
    generate_candidate_pairs,
)
from purser.llm.prefix_filter import find_candidate_documents
from purser.llm.shuffles import bloom_filter_rows
from purser.operators.skew import HotKeys, salted_join
from purser.workspace import stage

# Target shingle count and approximate maximum document count for a chunk (one side of a tile).
CHUNK_SHINGLES = 2**19
CHUNK_DOCUMENTS = 2**10

# A bucket gets another pivot only if the last one matched this fraction of the documents outside its largest cluster.
PIVOT_YIELD = 1 / 16

# Number of distance bins (rings) used to group the documents around a pivot.
RINGS = 100


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates in `docs` (doc_id, text) transitively. Returns doc_id, n_shingles, component_id and kept.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. Every edge is verified on the full shingle sets, and the threshold is inclusive. Each component is
    identified by its smallest document id, and that document is kept.

    A text that is null or has no words has no shingles and forms its own component. Texts are never truncated. Ids are
    deduplicated with `deduplicate_by_id`. Extra columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    sketches = stage(
        map_rows(
            docs.withColumn("text", text_or_empty().cast("binary")),
            partial(sketch, similarity),
            "doc_id long, n_shingles long, digest binary, signature binary",
        )
    )
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    with_representative = salted_join(
        sketches, representatives, ["digest"], ["doc_id"], "left"
    )
    node_signature = when(col("doc_id") == col("node"), col("signature"))
    doc_nodes = stage(
        with_representative.select(
            "doc_id",
            "n_shingles",
            coalesce("node", "doc_id").alias("node"),
            node_signature.alias("signature"),
        )
    )
    edges = _find_duplicate_edges(
        doc_nodes.filter("signature IS NOT NULL").drop("node"), docs, similarity
    )
    clustered = salted_join(
        doc_nodes.drop("signature"),
        connected_components(edges),
        ["node"],
        ["doc_id"],
        "left",
    )
    component = coalesce("component", "node")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def _find_duplicate_edges(
    sketches: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between the sketched documents to preserve the full graph's connected components."""
    members, hot = _find_shared_buckets(sketches, similarity)
    candidate_ids = stage(members.select("doc_id").distinct())
    texts = bloom_filter_rows(docs, candidate_ids, "doc_id").join(
        candidate_ids, "doc_id"
    )
    candidates = stage(
        texts.join(bloom_filter_rows(sketches, candidate_ids, "doc_id"), "doc_id")
    )

    leader_edges = _compare(_build_leader_tiles(members, hot), candidates, similarity)
    labelled = members.join(leader_edges.toDF("label", "doc_id"), "doc_id", "left")
    labelled = stage(labelled.withColumn("label", coalesce("label", "doc_id")))
    large_buckets = mixed_buckets = _find_multi_label_buckets(labelled)
    edges, tiles = [leader_edges], []
    while (
        distances := _compute_pivot_distances(
            labelled, large_buckets.filter("outer > 1"), hot, candidates, similarity
        )
    ) is not None:
        edges.append(distances.filter("is_near").select("pivot", "doc_id"))
        tiles.append(_build_ring_tiles(distances, hot, similarity))
        bucket_pivots = distances.select("bucket", "pivot").distinct()
        without_pivot = (
            hot.join(labelled, bucket_pivots, ["doc_id"], "left")
            .filter("pivot IS NULL")
            .drop("pivot")
        )
        labelled = stage(
            without_pivot.unionByName(
                distances.filter("NOT is_near").select(*labelled.columns)
            )
        )
        mixed_buckets = _find_multi_label_buckets(labelled)
        large_buckets = mixed_buckets.join(bucket_pivots, "bucket", "semi")
    if not (
        large_buckets := mixed_buckets.filter("outer > 1").select("bucket")
    ).isEmpty():
        labelled = _drop_isolated_documents(
            labelled, large_buckets, hot, candidates, similarity
        )
        mixed_buckets = _find_multi_label_buckets(labelled)
    remaining_tiles = reduce(
        DataFrame.unionByName,
        tiles,
        _build_remaining_tiles(labelled, mixed_buckets, hot),
    )
    return reduce(
        DataFrame.union, edges, _compare(remaining_tiles, candidates, similarity)
    )


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, HotKeys]:
    """Return one row per document and shared LSH bucket, along with the hot keys among those buckets.

    `load` is the chunk capacity that a document uses, and `bucket_load` is the total load of its bucket.
    """
    band = explode(sequence(lit(0), lit(similarity.bands - 1)))
    hashes = substring("signature", col("band") * similarity.rows + 1, similarity.rows)
    load = greatest("n_shingles", lit(CHUNK_SHINGLES // CHUNK_DOCUMENTS))
    banded = sketches.withColumn("band", band).select(
        xxhash64("band", hashes).alias("bucket"), "band", "doc_id", load.alias("load")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("bucket_load")
    )
    shared = stage(bucket_stats.filter("size > 1"))
    hot = HotKeys.from_sizes(shared, ["bucket"], "size")
    return (
        stage(
            hot.join(
                bloom_filter_rows(banded, shared, "bucket"),
                shared.drop("size"),
                ["doc_id"],
            )
        ),
        hot,
    )


def _chunk_count(load: Column) -> Column:
    return ceil(load / CHUNK_SHINGLES)


def _build_leader_tiles(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Build tiles that pair each document with its leader, which is replicated once per chunk of its followers.

    The source of a set of copies falls in the largest buckets, so a document's centrality is the total load of its
    buckets. That total is also an upper bound on the load of its followers.
    """
    with_leader = hot.join(members, _select_bucket_leaders(members), ["doc_id"])
    followers = (
        with_leader.groupBy("doc_id")
        .agg(F.max("leader").alias("leader"))
        .filter("leader.doc_id != doc_id")
    )
    return _assign_followers_to_tiles(followers).withColumns(
        {"label": col("doc_id"), "band": lit(0)}
    )


def _select_bucket_leaders(members: DataFrame) -> DataFrame:
    with_centrality = members.withColumn(
        "centrality", F.sum("bucket_load").over(Window.partitionBy("doc_id"))
    )
    return with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("leader")
    )


def _assign_followers_to_tiles(followers: DataFrame) -> DataFrame:
    tile = xxhash64(
        "leader.doc_id",
        pmod(xxhash64("doc_id"), _chunk_count(col("leader.centrality"))),
    )
    sides = array(
        struct(lit(LEFT).alias("side"), col("leader.doc_id")),
        struct(lit(RIGHT).alias("side"), "doc_id"),
    )
    return followers.select(tile.alias("tile"), inline(sides)).distinct()


def _compute_pivot_distances(
    labelled: DataFrame,
    large_buckets: DataFrame,
    hot: HotKeys,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame | None:
    """Return the rows in `large_buckets` with their `pivot`, the exact Jaccard `distance` to it and an `is_near` flag.

    The pivot is the most central document outside the bucket's main label. Buckets whose match rate is below
    `PIVOT_YIELD` are omitted. Returns None if no bucket remains.
    """

    @frugal
    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_pivot_overlaps(batch, similarity.shingle_words)
            for batch in rebatch_by_key(batches, "tile")
        )

    if large_buckets.isEmpty():
        return None
    members = hot.join(labelled, large_buckets.select("bucket", "main"), ["doc_id"])
    with_leader = stage(
        hot.join(
            members, _select_bucket_leaders(members.filter("label != main")), ["doc_id"]
        )
    )
    tiles = stage(_assign_followers_to_tiles(with_leader))
    texts = _join_tile_details(
        tiles, candidates.select("doc_id", "text"), HotKeys.of(tiles, ["doc_id"])
    )
    distances = texts.mapInArrow(
        compute_overlaps, "pivot long, doc_id long, shared long, all long"
    ).selectExpr(
        "pivot",
        "doc_id",
        "1 - shared / all AS distance",
        f"100 * shared >= {similarity.percent} * all AS is_near",
    )
    with_distance = stage(
        with_leader.selectExpr("* EXCEPT (leader)", "leader.doc_id AS pivot").join(
            distances, ["pivot", "doc_id"]
        )
    )
    match_rates = (
        with_distance.filter("label != main")
        .groupBy("bucket")
        .agg(expr("avg(int(is_near)) AS share"))
    )
    eligible = stage(match_rates.filter(col("share") >= PIVOT_YIELD))
    return (
        None
        if eligible.isEmpty()
        else stage(hot.join(with_distance, eligible.drop("share"), ["doc_id"]))
    )


def _build_ring_tiles(
    distances: DataFrame, hot: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each ring around a pivot with the unmatched documents the triangle inequality allows."""
    near = distances.filter("is_near").withColumns(
        {"ring": ceil(col("distance") * RINGS), "label": col("pivot")}
    )
    rings = near.groupBy("bucket", "ring").agg(
        F.max("distance").alias("radius"), _chunk_count(F.sum("load")).alias("inner")
    )
    # The epsilon prevents rounding error from dropping a pair that lies exactly on the threshold.
    max_distance = col("radius") + 1 - similarity.percent / 100 + 1e-9
    in_range = hot.join(distances.filter("NOT is_near"), rings, ["doc_id"]).filter(
        col("distance") <= max_distance
    )
    sizes = in_range.groupBy("bucket", col("ring").alias("met"), "inner").agg(
        _chunk_count(F.sum("load")).alias("outer")
    )
    combined = hot.join(
        near.unionByName(in_range.select(*near.columns)), sizes, ["doc_id"]
    ).filter("ring = met")
    chunked = combined.selectExpr(
        "*",
        "pmod(xxhash64(doc_id, bucket), if(is_near, inner, outer)) AS chunk",
        "explode(sequence(0L, if(is_near, outer, inner) - 1)) AS other",
    )
    tile = "xxhash64(bucket, pivot, ring, if(is_near, array(chunk, other), array(other, chunk)))"
    return chunked.selectExpr(
        f"{tile} AS tile",
        f"if(is_near, {LEFT}, {RIGHT}) AS side",
        "doc_id",
        "label",
        "band",
    )


def _find_multi_label_buckets(labelled: DataFrame) -> DataFrame:
    """Return multi-label buckets with their `main` label and the chunk counts for it (`inner`) and the rest (`outer`)."""
    label_loads = labelled.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    buckets = label_loads.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _chunk_count(F.sum("load") - F.max("load")).alias("outer"),
        _chunk_count(F.max("load")).alias("inner"),
    )
    return stage(buckets.filter("outer > 0"))


def _drop_isolated_documents(
    labelled: DataFrame,
    large_buckets: DataFrame,
    hot: HotKeys,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop documents in `large_buckets` that the prefix filter proves have no near duplicate in those buckets.

    An isolated document stays in any bucket it shares with a document that was not checked, so no edge is lost.
    """
    checked_ids = stage(
        hot.join(labelled, large_buckets, ["doc_id"]).select("doc_id").distinct()
    )
    candidate_ids = find_candidate_documents(
        bloom_filter_rows(candidates, checked_ids, "doc_id").join(
            checked_ids, "doc_id"
        ),
        similarity,
    )
    flags = checked_ids.join(
        candidate_ids.withColumn("is_loner", lit(False)), "doc_id", "left"
    ).fillna({"is_loner": True})
    flagged = stage(labelled.join(flags, "doc_id", "left"))
    unchecked_buckets = flagged.filter("is_loner IS NULL").select("bucket").distinct()
    retained = hot.join(flagged.filter("is_loner"), unchecked_buckets, ["doc_id"])
    return stage(
        flagged.filter("is_loner IS NOT TRUE").unionByName(retained).drop("is_loner")
    )


def _build_remaining_tiles(
    labelled: DataFrame, mixed_buckets: DataFrame, hot: HotKeys
) -> DataFrame:
    """Build tiles that cover every pair of documents with different labels in a bucket.

    Documents outside the main label go in the first `outer` chunks, and the rest in the chunks after them. Each outer
    chunk is paired with itself and every later chunk, so the cost is O(outer documents * bucket size).
    """
    is_outer = col("label") != col("main")
    chunk_hash = xxhash64("doc_id", "bucket")
    outer, inner, chunk, other = map(col, ("outer", "inner", "chunk", "other"))
    chunked = hot.join(labelled, mixed_buckets, ["doc_id"]).select(
        "*",
        when(is_outer, pmod(chunk_hash, outer))
        .otherwise(outer + pmod(chunk_hash, inner))
        .alias("chunk"),
        explode(
            sequence(lit(0), when(is_outer, outer + inner).otherwise(outer) - 1)
        ).alias("other"),
    )
    return chunked.select(
        xxhash64("bucket", least(chunk, other), greatest(chunk, other)).alias("tile"),
        when(chunk < other, LEFT)
        .when(chunk == other, BOTH)
        .otherwise(RIGHT)
        .alias("side"),
        "doc_id",
        "label",
        "band",
    )


def _compare(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges in `tiles` as label pairs. Text is joined only for rows in a pair that survives pruning."""
    edge_schema = pa.schema([("left", pa.int64()), ("right", pa.int64())])

    @frugal
    def filter_candidate_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in generate_candidate_pairs(batch, similarity):
                is_candidate[left] = is_candidate[right] = True
            yield batch.select(tile_columns).filter(is_candidate)

    @frugal
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from rows_to_batches(
                verify_candidate_pairs(batch, similarity), edge_schema
            )

    tiles, tile_columns = stage(tiles), tiles.columns
    hot = HotKeys.of(tiles, ["doc_id"])
    pruned_tiles = _join_tile_details(tiles, candidates.drop("text"), hot).mapInArrow(
        filter_candidate_rows, tiles.schema
    )
    return stage(
        _join_tile_details(pruned_tiles, candidates, hot).mapInArrow(
            verify_pairs, "left long, right long"
        )
    )


def _join_tile_details(tiles: DataFrame, details: DataFrame, hot: HotKeys) -> DataFrame:
    """Join document details to tiles, then partition and sort by tile. Salting spreads hot leaders across tasks."""
    return (
        hot.join(tiles, details, ["tile"])
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "doc_id")
    )
