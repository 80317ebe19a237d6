"""URL filtering with allowlists and blocklists of any size, using equi-joins instead of pattern matching.

Each URL is expanded into the few host suffixes and path prefixes that a rule could match. These candidates are joined
to the rules on a prefix of their SHA-256 digests; the full digest is compared only when the prefix matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.addresses import url_host, lower_ascii, url_path
from statloom.llm.frames import nest_columns, to_valid_text, unnest_columns
from statloom.operators.joins import skew_safe_join

VERDICTS = ("allow", "block")

_URL_KEY = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence; ties go to block rules, then to the longer
    host. If no rule matches, `rule` is null and the verdict is `default`. A rule without a path matches every path,
    and one without a host or a valid verdict is ignored. Results don't depend on `prefix_bytes`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate rows are preserved.
    Other columns pass through unless an output column of the same name replaces them.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        lower_ascii("host").alias("host"),
        to_valid_text("path").alias("path"),
        "verdict",
    )
    rows = nest_columns(
        pages, url_host("url").alias("host"), url_path("url").alias("path")
    )

    candidates = _expand_lookup_candidates(rows.select(*_URL_KEY), rules)
    digest = _url_digest(
        F.expr("substring_index(host, '.', -labels)"), F.left("path", "length")
    )
    probes = candidates.withColumn("prefix", F.substring(digest, 1, prefix_bytes))
    prefix_matches = skew_safe_join(
        probes, _group_rules_by_prefix(rules, prefix_bytes), ["prefix"], "inner"
    )
    digest_matches = prefix_matches.withColumn("rule", F.explode("rules")).where(
        F.col("rule.digest") == digest
    )
    best_matches = digest_matches.groupBy(*_URL_KEY).agg(
        F.max("rule.precedence").alias("winner")
    )
    return unnest_columns(
        skew_safe_join(rows, best_matches, _URL_KEY),
        *_URL_KEY,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _expand_lookup_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL by the host label counts (`labels`) and path lengths (`length`) in the rules, up to its own.

    Only the distinct values are collected to the driver. There are few of them, since n distinct lengths require
    n² / 2 characters of rules.
    """
    label_count = F.size(F.split("host", r"\."))
    rule_label_counts, rule_path_lengths = rules.agg(
        F.collect_set(label_count), F.collect_set(F.length("path"))
    ).first()

    def explode_up_to(values: list[int], limit: Column) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
            )
        )

    suffixes = urls.withColumn("labels", explode_up_to(rule_label_counts, label_count))
    return suffixes.withColumn(
        "length", explode_up_to(rule_path_lengths, F.length("path"))
    )


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group `rules` by digest prefix, resolving duplicate and conflicting rules by precedence."""
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.col("verdict") == "block",
        F.length("host"),
        rule.alias("rule"),
        "verdict",
    )
    deduplicated = rules.groupBy(
        _url_digest(F.col("host"), F.col("path")).alias("digest")
    ).agg(F.max(precedence).alias("precedence"))
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    return deduplicated.groupBy(prefix).agg(
        F.collect_list(F.struct("digest", "precedence")).alias("rules")
    )


def _url_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of a host and path. The `?` separator is unambiguous because no host contains it."""
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))
