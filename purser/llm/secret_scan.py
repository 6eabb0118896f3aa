"""Incremental secret scanning across all file versions, deduplicated by content. Uses only native Spark functions.

Blobs are content-addressed by SHA-256. A ledger table records the rule versions each blob has been scanned with and
their findings. A scan processes only the missing (blob, rule version) pairs, then joins every path to the ledger.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from purser.llm.corpus import text_or_empty
from purser.llm.shuffles import flag_bloom_matches, bloom_filter_rows
from purser.operators.pruning import SMALL_PAGES, prefilter_by_keys
from purser.operators.skew import salted_join
from purser.sources.filesystem import glob_paths
from purser.workspace import create_local_df, release_staged, stage

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<rule:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule based on a Java regex, matched left to right without overlap.

    Capture group `group` holds the secret and must extend to the end of the match. A match whose secret is shorter
    than `min_length` characters is not reported, but still consumes its input. A finding spans the secret, or with
    `whole_match` the entire match, including any prefix such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that any change to the rule triggers a rescan."""
        definition = f"{'whole:' if self.whole_match else ''}{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Common secret formats: values assigned to credential-like names, cloud access key IDs and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus PEM private key headers, tokens with a known service prefix and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger. Each entry holds a blob, the rule versions applied to it in one scan, and their findings."""
    if not glob_paths(spark, ledger):
        return create_local_df(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def scan_versions(
    versions: DataFrame,
    path_columns: Sequence[str],
    ledger: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan each row's `text` for secrets and append new results to the ledger, a Parquet table on shared storage.

    `path_columns` identify a file version, e.g. repository, path and commit. Each row is returned with those columns,
    its `blob` hash and its `findings` (kind, start, end), sorted by start and then by rule order. Offsets are in code
    points and the end is exclusive. The ledger stores only offsets, never the secrets. Entries are self-contained,
    so the next run resumes an interrupted scan.

    Null text is treated as empty, and texts are never truncated. Null paths and duplicate rows are preserved.
    Extra columns are ignored, and empty input produces no rows.

    Ledger files are sorted by blob, so a small scan reads only the Parquet pages near its own blobs. Text that is
    known to be new is scanned map-side, and only its matches are shuffled.
    """
    texts = versions.select(
        struct(*path_columns).alias("path"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("holder", xxhash64("path"))
    # Make the join key non-nullable; otherwise the join's null check would hash every text a second time.
    texts = texts.withColumn("blob", coalesce(sha2("text", 256), lit("")))
    paths = stage(texts.select("path", "holder", "blob"))
    pending = stage(_find_unscanned_blobs(paths, _entries_of(paths, ledger), rules))
    if not pending.isEmpty():
        to_scan = _scanned_in_place(texts, paths, pending, rules).join(
            pending, ["holder", "blob"]
        )
        scanned = _with_match_deltas(to_scan, rules, "late").withColumn(
            "steps", concat("early", "late")
        )
        entries = _entries(scanned).sortWithinPartitions("blob")
        entries.write.options(**SMALL_PAGES).mode("append").parquet(ledger)
    release_staged(pending)
    joined = salted_join(
        paths,
        _current_findings(_entries_of(paths, ledger), rules),
        ["blob"],
        ["holder"],
        "left",
    )
    return joined.select(
        "path.*", "blob", coalesce("findings", array()).alias("findings")
    )


def _entries_of(paths: DataFrame, ledger: str) -> DataFrame:
    pruned = prefilter_by_keys(
        read_ledger(paths.sparkSession, ledger),
        paths,
        "blob",
        "conv(left(blob, 15), 16, 10)",
    )
    return pruned.join(paths.select("blob").distinct(), "blob", "semi")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return array(*(lit(rule.version) for rule in rules))


def _find_unscanned_blobs(
    paths: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs with their missing rule versions and the hash of one path (`holder`) to read the text from."""
    blobs = paths.groupBy("blob").agg(F.min("holder").alias("holder"))
    seen = entries.groupBy("blob").agg(flatten(collect_list("rules")).alias("seen"))
    missing = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        blobs.join(seen, "blob", "left")
        .select("blob", "holder", missing.alias("rules"))
        .filter("size(rules) > 0")
    )


def _scanned_in_place(
    texts: DataFrame, paths: DataFrame, pending: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return possibly pending rows with either their `early` matches or their text. Must be followed by an exact join.

    One Bloom filter drops rows that are definitely not pending. A second identifies rows that are definitely the
    selected `holder` of a blob that needs every rule, and these are scanned map-side. Only rows that neither filter
    resolves keep their text, so false positives never cause an unnecessary scan.
    """
    new_blobs = pending.filter(size(array_except(_rule_versions(rules), "rules")) == 0)
    other_paths = paths.join(new_blobs, ["holder", "blob"], "anti")
    flagged = flag_bloom_matches(
        bloom_filter_rows(texts, pending, "holder"), other_paths, "holder", "in_doubt"
    )
    scanned = _with_match_deltas(
        flagged.withColumn("rules", when(~col("in_doubt"), _rule_versions(rules))),
        rules,
        "early",
    )
    return scanned.selectExpr(
        "holder", "blob", "early", "if(in_doubt, text, NULL) AS text"
    )


def _with_match_deltas(
    blobs: DataFrame, rules: Sequence[Rule], output_col: str
) -> DataFrame:
    """Add the `_match_deltas` from applying each row's `rules` to its `text`, or an empty array if either is null."""
    found = {
        f"found_{index}": when(
            array_contains("rules", rule.version),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )
        for index, rule in enumerate(rules)
    }
    deltas = concat(
        *(_match_deltas(rule, col(name)) for rule, name in zip(rules, found))
    )
    return blobs.withColumns(found).withColumn(output_col, deltas).drop(*found)


def _entries(scanned: DataFrame) -> DataFrame:
    """Build ledger entries from `scanned` (blob, rules, steps).

    Spark returns regex matches without offsets, so each end offset is the running total of match and gap lengths.
    Computing it with a window function keeps the cost linear for texts with very many matches.
    """
    deduplicated = scanned.select("blob", "rules", "steps").distinct()
    matches = deduplicated.repartition("blob").select(
        "blob", "rules", inline_outer("steps")
    )
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn("end", F.sum("advance").over(running_window))
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _match_deltas(rule: Rule, found: Column) -> Column:
    """Return each match's end offset relative to the end of the previous match, along with its span length."""
    gaps = F.slice(split("text", rule.pattern), 1, size(found))
    secrets = (
        regexp_extract_all("text", lit(rule.pattern), rule.group)
        if rule.group
        else found
    )
    segments = arrays_zip(
        gaps.alias("gap"), found.alias("match"), secrets.alias("secret")
    )

    def to_delta(segment: Column, ordinal: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match" if rule.whole_match else "secret"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    return when(size(found) > 0, transform(segments, to_delta)).otherwise(array())


def _current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per blob with findings for `rules`. Findings from other rule versions remain in the ledger."""
    ranked = entries.select("blob", inline("findings")).withColumn(
        "rank", array_position(_rule_versions(rules), col("rule")).cast("int")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rank", "end")))
    kinds = array(*(lit(rule.kind) for rule in rules))

    def format_finding(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return (
        ranked.filter("rank > 0")
        .groupBy("blob")
        .agg(transform(sorted_findings, format_finding).alias("findings"))
    )
