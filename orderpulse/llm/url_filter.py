"""URL allow/block filtering that follows redirects and canonical links, using DataFrame functions only.

URLs linked by redirects or canonical links serve the same content, so they are grouped into connected
components. A URL that matches no rule inherits the verdict of its component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import connected_components, replace_with_component
from orderpulse.llm.rows import broadcast_if_small, materialize_table
from orderpulse.llm.urls import (
    address_of,
    declared_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from orderpulse.operators.skew import attach

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame for :func:`apply_url_rules` from a short list of (``action``, ``host``, ``path``) tuples."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            rules_array.cast("array<struct<action:string,host:string,path:string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block ``verdict`` to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``action``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest
    match determines the verdict and is returned as ``rule``; allow wins ties. A page with no match inherits from
    its ``alias_group``: all URLs, crawled or not, connected to it by canonical links, meta refresh tags or
    ``redirects`` (``url``, ``target``). It is blocked if a rule blocks at least one alias and no alias is
    explicitly allowed. The deciding alias's rule is returned as ``inherited_rule``. All other pages are allowed.
    The output also includes ``host`` and ``path``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null or empty HTML declares no
    aliases, and long HTML is scanned in full. Duplicate pages and null ids are preserved; empty input gives empty
    output. Rules without a host or a valid action are ignored, as are redirects with a null URL or target. A null
    rule path matches every path. Duplicate rules and redirects have no effect. Other columns are not read.
    """
    url = F.col("url")
    targets = F.transform(
        declared_aliases(F.col("html")), lambda reference: resolve_url(url, reference)
    )
    pages = materialize_table(
        pages.select("page_id", url, targets.alias("targets")), "page-links"
    )
    links = pages.select(url, F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select(url, "target"))
    components = connected_components(
        links.select(address_of(url), address_of(F.col("target")))
    )

    all_urls = pages.select(url).union(links.select(F.explode(F.array(url, "target"))))
    matched_urls = _match_longest_rules(all_urls, rules).withColumn(
        "alias_group", address_of(url)
    )
    matched_urls = materialize_table(
        replace_with_component(matched_urls, components, "alias_group"), "ruled-urls"
    )
    # "allow" sorts before "block", which gives it precedence within a group.
    inherited_rule = F.min(F.struct("action", "rule")).alias("inherited")
    group_rules = (
        matched_urls.filter(F.col("alias_group").isNotNull())
        .groupBy("alias_group")
        .agg(inherited_rule)
    )

    enriched_pages = replace_with_component(
        pages.select("page_id", url, address_of(url).alias("alias_group")),
        components,
        "alias_group",
    )
    enriched_pages = attach(
        attach(enriched_pages, matched_urls.drop("alias_group"), ["url"]),
        group_rules,
        ["alias_group"],
    )
    return enriched_pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("action", "inherited.action", F.lit(ALLOW)).alias("verdict"),
        "alias_group",
        F.when(F.col("rule").isNull(), F.col("inherited.rule")).alias("inherited_rule"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct ``url``, dropping unmatched URLs."""
    rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "action",
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    rules = materialize_table(rules, "url-rules")
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    url_parts = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    host_suffixes = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    url_parts = url_parts.withColumn(
        "domain", F.explode(F.array_distinct(host_suffixes))
    )
    matches = attach(url_parts, broadcast_if_small(rules), ["domain"], "inner").filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix")
    longest_match = F.min(F.struct(-F.length(rule), "action", rule.alias("rule")))
    return (
        matches.groupBy("url")
        .agg(longest_match.alias("best"))
        .select("url", "best.rule", "best.action")
    )
