"""Rule-based URL filtering that falls back to link-based host trust and distrust scores when no rule matches.

Trust propagates forward along links from trusted seeds (TrustRank; Gyongyi et al., 2004). Distrust propagates backward
from blocked seeds, penalising hosts that link to bad sites (Anti-TrustRank; Krishnan and Raj, 2006). Implemented
entirely in Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shuffle_partitions,
)
from formlens.sources.folders import Folder

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-3

# Hosts with a higher out-degree are hubs. Their links are salted into buckets of about this size to limit skew.
TARGETS_PER_PART = 1_000

# PageRank iterations per query plan. After each round, the scores are materialised and checked for convergence.
STEPS_PER_ROUND = 6

# Minimum distrust required to block a host, on a scale where each seed starts with a score of 1.
MIN_DISTRUST = 0.1

# A host becomes a blocked seed if its name contains any of these as a whole word.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def decision(self, host: Column, path: Column) -> Column:
        """Return a (rule, verdict) struct if the rule matches, otherwise null."""
        is_match = (
            (host == self.host) | host.endswith(f".{self.host}")
        ) & path.startswith(self.path)
        return when(
            is_match,
            struct(lit(self.name).alias("rule"), lit(self.verdict).alias("verdict")),
        )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), URL_PATTERN, 1))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) using the longest matching rule. Ties go to the first listed."""
    host = extract_host("url")
    path = regexp_extract(coalesce("url", lit("")), URL_PATTERN, 2)
    decisions = [
        rule.decision(col("host"), col("path"))
        for rule in sorted(rules, key=lambda r: -len(r.name))
    ]
    decision = coalesce(
        *decisions, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed_urls.withColumn("decision", decision).select(
        *parsed_urls.columns, "decision.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (source, target) host pairs from the anchors in ``html``, excluding self-links."""
    targets = regexp_extract_all(
        regexp_replace("html", COMMENT_OR_SCRIPT_PATTERN, ""), lit(LINK_HOST_PATTERN)
    )
    links = pages.select(
        extract_host("url").alias("source"),
        explode(array_distinct(targets)).alias("target"),
    )
    links = links.withColumn("target", _lower_ascii("target"))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def select_seed_hosts(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return (host, verdict) for hosts with a spam word in their name or a majority rule verdict across their pages."""
    has_majority = {
        verdict: 2 * count_if(col("verdict") == verdict) > count("*")
        for verdict in (ALLOW, BLOCK)
    }
    is_spam = exists(split("host", "[^a-z]+"), lambda word: word.isin(list(spam_words)))
    verdict = when(is_spam | has_majority[BLOCK], BLOCK).when(
        has_majority[ALLOW], ALLOW
    )
    return rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _join_host_attributes(
    df: DataFrame, host_attributes: DataFrame, row_key: str
) -> DataFrame:
    """Left-join a materialised lookup table with one row per host, tolerating host skew in ``df``."""
    n_bytes = host_attributes.agg(
        F.sum(octet_length("host") + 2 * NARROW_ROW_BYTES)
    ).first()[0]
    return join_lookup(df, host_attributes, "host", n_bytes or 0, [row_key])


def _build_adjacency_lists(
    links: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Build (host, part, targets, share) adjacency lists, partitioned and sorted for a sort-merge join.

    ``share`` is the fraction of the host's score that each target receives.
    """
    salt = coalesce(pmod(xxhash64("target"), "n_parts"), lit(0))
    salted_links = _join_host_attributes(links, hubs, "target").withColumn("part", salt)
    edge_weight = damping / coalesce(F.max("n_targets"), count("*"))
    grouped = salted_links.repartition(
        get_shuffle_partitions(links.sparkSession), "host", "part"
    ).groupBy("host", "part")
    adjacency = grouped.agg(
        collect_list("target").alias("targets"), edge_weight.alias("share")
    )
    return adjacency.sortWithinPartitions("host", "part")


def _propagate_scores(
    scores: DataFrame, start: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Run one PageRank iteration. Each hub's ``n_parts`` is carried with its score to avoid reshuffling the links."""
    salt = explode(sequence(lit(0), coalesce("n_parts", lit(1)) - 1))
    salted_scores = scores.filter(isnotnull("score")).select(
        "host", salt.alias("part"), "score"
    )
    joined = adjacency.join(salted_scores.hint("merge"), ["host", "part"])
    contributions = joined.select(
        explode("targets").alias("host"), (col("score") * col("share")).alias("score")
    )
    by_host = start.unionByName(contributions, allowMissingColumns=True).groupBy("host")
    return by_host.agg(F.sum("score").alias("score"), F.max("n_parts").alias("n_parts"))


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return (host, score) for hosts reachable from the distinct ``seeds`` (host) via ``links`` (source, target).

    Each seed starts with a score of 1. Each iteration scales a host's newly received score by ``damping`` and splits
    it evenly among its targets. The summed contributions are unnormalised personalised PageRank. Iteration stops
    once the remaining iterations could add at most ``tolerance`` in total. Like the scores, this error bound is
    relative to a single seed, so it holds for every host regardless of the number of seeds.

    The links are shuffled once and cached. Iterations shuffle only the scores, and only the latest totals are retained.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    links = links.select(col("source").alias("host"), "target")
    out_degrees = links.groupBy("host").agg(count("*").alias("n_targets"))
    n_parts = ceil(col("n_targets") / TARGETS_PER_PART)
    hubs = checkpoint(
        out_degrees.withColumn("n_parts", n_parts).filter(col("n_parts") > 1)
    )
    seed_scores = seeds.select("host", lit(1.0).alias("score"))
    scratch_dir = Folder(links.sparkSession, new_scratch_path(links.sparkSession))
    initial_scores = seed_scores.unionByName(
        hubs.drop("n_targets"), allowMissingColumns=True
    )
    scores = initial_scores = scratch_dir.write_table(
        "start", initial_scores.hint("rebalance")
    )

    with cached(_build_adjacency_lists(links, hubs, damping)) as adjacency:
        total, n_rounds, decay = seed_scores.count(), 0, damping**STEPS_PER_ROUND
        error_bound = total * damping / (1 - damping) if adjacency.count() else 0
        while error_bound > tolerance:
            for _ in range(STEPS_PER_ROUND):
                scores = _propagate_scores(scores, initial_scores, adjacency)
            scores = scratch_dir.write_table(f"round_{n_rounds + 1}", scores)
            (scratch_dir / f"round_{n_rounds}").remove()
            n_rounds += 1
            previous_total, total = total, scores.agg(F.sum("score")).first()[0]
            error_bound = (total - previous_total) * decay / (1 - decay)
    return scores.select("host", "score").dropna()


def classify_hosts(
    links: DataFrame,
    seeds: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return (host, trust, distrust, verdict) for every host reachable from ``seeds`` (host, verdict).

    Seeds keep their verdict, with block taking precedence over allow. Any other host is blocked if its distrust is
    at least ``min_distrust`` and exceeds its trust.
    """
    links = checkpoint(links.select("source", "target").dropna())
    seeds = checkpoint(
        seeds.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.max("verdict").alias("verdict"))
    )
    pagerank_inputs = [(links, ALLOW), (links.toDF("target", "source"), BLOCK)]
    trust, distrust = run_concurrently(
        links.sparkSession,
        [
            partial(
                personalised_pagerank,
                edges,
                seeds.filter(col("verdict") == verdict),
                damping,
                tolerance,
            )
            for edges, verdict in pagerank_inputs
        ],
    )
    host_scores = (
        trust.toDF("host", "trust")
        .join(distrust.toDF("host", "distrust"), "host", "full")
        .fillna(0.0)
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return host_scores.join(seeds, "host", "left").withColumn("verdict", verdict)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    **settings: float,
) -> DataFrame:
    """Classify ``pages`` (page_id, url, html), returning (page_id, host, path, rule, verdict, trust, distrust) per row.

    The longest matching rule sets the verdict, falling back to the host verdict from ``classify_hosts``, which receives
    ``settings``. ``seeds`` (host, verdict) may be a blocklist of any size and defaults to ``select_seed_hosts`` output.

    A URL that is null or lacks '://' has an empty host and path. Unreachable hosts are allowed, with zero trust and
    distrust. Null html yields no links. Duplicate rows and rows with a null id are classified normally, and links
    are deduplicated. Empty input returns an empty DataFrame.
    """
    rule_results = apply_rules(pages, rules)
    hosts = classify_hosts(
        extract_host_links(pages),
        select_seed_hosts(rule_results) if seeds is None else seeds,
        **settings,
    )
    verdicts = _join_host_attributes(
        rule_results,
        checkpoint(hosts.withColumnRenamed("verdict", "host_verdict")),
        "page_id",
    )
    verdicts = verdicts.withColumn(
        "verdict", coalesce("verdict", "host_verdict", lit(ALLOW))
    )
    return verdicts.select(*rule_results.columns, "trust", "distrust").fillna(
        0, ["trust", "distrust"]
    )


# --- Job entry point ---

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_verdicts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's link graph scores."""
    pages = spark.read.parquet(f"{data}/pages.parquet")
    verdicts = filter_urls(pages, URL_RULES)
    if output is None:
        return verdicts
    verdicts.write.parquet(output)
    return spark.read.parquet(output)
