"""URL filtering: allow or block pages by rule, falling back to host reputation when no rule matches.

Reputation is personalised PageRank over the host link graph. Trust propagates along links from
trusted seeds (Gyöngyi, Garcia-Molina and Pedersen's TrustRank, 2004). Distrust propagates in reverse
from blocked seeds, since a host is responsible for its outbound links but not its inbound ones
(Krishnan and Raj's Anti-Trust Rank, 2006).
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from kerbwatch.llm.expressions import text_or_empty
from kerbwatch.operators.joins import lookup_join, summary_join
from kerbwatch.session import cached, loop_storage, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
LINKS_PER_SHARD = 10_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'<>\s]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, with ties going to the earlier rule. An unmatched page is
    blocked if its host's distrust exceeds its trust by at least ``threshold``. A host's trust and
    distrust seed weights are the fractions of its pages that the rules allow and block. ``seeds``
    (host, trust, distrust) supplies any number of extra seeds. See ``propagate_trust`` for scoring.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. A URL that is null or lacks ``://`` gets an empty host and path, is excluded
    from the graph, and is allowed. Null or empty HTML has no links, and long HTML is scanned in full.
    Every row gets a verdict, including duplicates and rows with a null id. Other columns are ignored,
    and empty input gives an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = text_or_empty(url_column)
    parsed = pages.select(
        col(id_column).alias("id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        text_or_empty(html_column).alias("html"),
    ).withColumn("rule", _match_longest_rule(rules))

    pages_with_host = parsed.filter(col("host") != "")
    verdict_fractions = [
        avg(col("rule.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    ]
    rule_seeds = (
        pages_with_host.groupBy("host")
        .agg(*verdict_fractions)
        .toDF("host", "trust", "distrust")
    )
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.unionByName(seeds.select(rule_seeds.columns))
    )
    scores = propagate_trust(
        extract_host_links(pages_with_host), seeds, damping, tolerance
    )

    scored = lookup_join(parsed.drop("html"), scores, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    reputation_verdict = when(
        col("distrust") - col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (source, target) edges from each page's ``host`` to the other hosts its ``html`` links to."""
    targets = explode_outer(
        array_distinct(regexp_extract_all("html", lit(_LINKED_HOST)))
    )
    links = pages.select(col("host").alias("source"), targets.alias("target"))
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    lane_links: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reached from ``seeds`` (host, trust, distrust).

    Each host accumulates the mass it receives and propagates ``damping`` times that mass, split evenly
    across its ``links``: trust to their targets, distrust to their sources. This is personalised
    PageRank, scaled so that an isolated seed scores its own weight, which keeps thresholds independent
    of graph size. Seed weights are ignored unless positive and finite.

    Scores are underestimated by at most ``tolerance``. Iteration continues until the total residual
    mass is within that bound, since a link farm can concentrate many tiny contributions in one host.

    Links are partitioned once, with high-degree hosts salted into shards of about ``lane_links`` links.
    Each iteration then shuffles only the scores, after map-side aggregation.
    """
    if not (0 <= damping < 1 and tolerance > 0 and lane_links > 0):
        raise ValueError(
            "damping must lie in [0, 1), and tolerance and lane_links must be positive"
        )

    def unpivot_by_trust(
        trust_columns: Sequence[str],
        distrust_columns: Sequence[str],
        aliases: Sequence[str],
    ) -> Column:
        structs = [
            struct(
                lit(trusted).alias("trusted"),
                *(col(name).alias(alias) for name, alias in zip(columns, aliases)),
            )
            for trusted, columns in ((True, trust_columns), (False, distrust_columns))
        ]
        return inline(array(*structs))

    host_key = ["trusted", "host"]
    shard_key = ["trusted", "host", "lane"]
    mass = col("mass")
    num_shards = ceil(col("degree") / lane_links)
    with loop_storage(links.sparkSession) as materialize:
        edges = materialize(links).select(
            unpivot_by_trust(
                ["source", "target"], ["target", "source"], ["host", "next"]
            )
        )
        degrees = materialize(edges.groupBy(host_key).agg(count("*").alias("degree")))
        edges = summary_join(edges, degrees, host_key, "inner").withColumn(
            "lane", pmod(xxhash64("next"), num_shards)
        )
        edges = (
            materialize(edges.drop("degree"))
            .repartition(*shard_key)
            .sortWithinPartitions(*shard_key)
        )
        weights = seeds.select(
            "host", unpivot_by_trust(["trust"], ["distrust"], ["mass"])
        )
        score_deltas = [
            materialize(
                weights.withColumn("mass", mass.cast("double")).filter(
                    (mass > 0) & (mass < math.inf)
                )
            )
        ]
        with cached(edges):
            while (score_deltas[-1].agg(F.sum(mass)).first()[0] or 0) * damping / (
                1 - damping
            ) > tolerance:
                outgoing = (
                    score_deltas[-1]
                    .join(degrees, host_key)
                    .withColumn("mass", damping * mass / col("degree"))
                )
                contributions = edges.join(
                    outgoing.withColumn(
                        "lane", explode(sequence(lit(0), num_shards - 1))
                    ),
                    shard_key,
                )
                incoming = contributions.groupBy(
                    col("next").alias("host"), "trusted"
                ).agg(F.sum(mass).alias("mass"))
                score_deltas.append(materialize(incoming))
        # Round to mask floating-point differences caused by summation order.
        sums = [
            F.round(F.sum(mass * (col("trusted") == trusted).cast("int")), 9)
            for trusted in (True, False)
        ]
        return materialize_to_parquet(
            reduce(DataFrame.union, score_deltas)
            .groupBy("host")
            .agg(*sums)
            .toDF("host", "trust", "distrust")
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
