"""Filter pages by URL rules, propagating blocks to a page's aliases through redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillwise.llm.components import connected_components
from tillwise.llm.urls import (
    address_of,
    extract_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from tillwise.operators.joins import Lookup, skew_safe_join
from tillwise.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``pages`` (``page_id``, ``url``, ``html``) against ``rules`` (``action``, ``host``, ``path``).

    A rule matches its host and all subdomains by path prefix. The longest match wins, and allow wins ties.
    A page with no matching rule inherits the verdict of its aliases: the URLs, crawled or not, connected to it by
    canonical links, refresh tags and ``redirects`` (``url``, ``location``). It is blocked if a rule blocks one of
    them and no rule allows any; otherwise it is allowed.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule`` or null, ``verdict``, and the inherited
    ``alias_rule``, if any. A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is
    allowed. Duplicate rows and rows with null ids are preserved; rules containing a null are ignored.
    """
    url = col("url").cast("string")
    matcher = _RuleMatcher(rules)
    targets = transform(extract_aliases(url, col("html").cast("string")), address_of)
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "node": address_of(url),
        "targets": targets,
    }
    parsed = materialise(
        pages.select(
            "page_id", *(value.alias(name) for name, value in url_columns.items())
        )
    )

    edges = parsed.select("node", explode("targets"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                address_of(url), address_of(resolve_url(url, col("location")))
            )
        )
    components = connected_components(edges)
    nodes = (
        components.union(components.select("component", "component"))
        .union(parsed.select("node", "node").dropna())
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    nodes = materialise(
        nodes.withColumns(
            {"host": extract_host(col("node")), "path": extract_path(col("node"))}
        )
    )
    inherited = F.max(struct("ruling.allows", "ruling.rule")).alias("inherited")
    component_rules = matcher.judge(nodes, "inner").groupBy("component").agg(inherited)
    alias_rules = skew_safe_join(nodes, component_rules, ["component"]).select(
        "node", "inherited"
    )

    evaluated = skew_safe_join(
        matcher.judge(parsed.drop("targets"), "left"), alias_rules, ["node"], "left"
    )
    is_allowed = coalesce("ruling.allows", "inherited.allows", lit(True))
    return evaluated.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        when(col("ruling").isNull(), col("inherited.rule")).alias("alias_rule"),
    )


class _RuleMatcher:
    """Match rules using only equi-joins, so the cost per URL does not grow with the number of rules."""

    def __init__(self, rules: DataFrame):
        action = col("action")
        valid_action = when(action.isin(ALLOW, BLOCK), action).otherwise(
            raise_error("A rule must allow or block")
        )
        normalised = rules.dropna(subset=["action", "host", "path"]).select(
            extract_host(concat(lit("://"), "host")).alias("suffix"),
            col("path").alias("prefix"),
            (valid_action == ALLOW).alias("allows"),
        )
        keys = ["suffix", "prefix"]
        self._rules = Lookup(
            normalised.groupBy(*keys).agg(F.max("allows").alias("allows")), keys
        )
        lengths = self._rules.frame.groupBy("suffix").agg(
            collect_set(F.length("prefix")).alias("lengths")
        )
        self._prefix_lengths = Lookup(lengths, ["suffix"])
        self._most_labels = (
            self._rules.frame.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
        )

    def judge(self, df: DataFrame, how: str) -> DataFrame:
        """Add the best matching rule for each row's ``host`` and ``path`` as ``ruling``."""
        suffixes = (
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, self._most_labels + 1)
        )
        suffix = explode(array_distinct(array(*suffixes)))
        hosts = self._prefix_lengths.attach(
            df.select("host", "path").distinct().withColumn("suffix", suffix)
        )
        prefixes = transform("lengths", lambda length: left("path", length))
        matches = self._rules.attach(
            hosts.select("host", "path", "suffix", explode(prefixes).alias("prefix"))
        )
        rule = concat("suffix", "prefix")
        best_match = F.max(struct(F.length(rule), "allows", rule.alias("rule"))).alias(
            "ruling"
        )
        return skew_safe_join(
            df, matches.groupBy("host", "path").agg(best_match), ["host", "path"], how
        )
