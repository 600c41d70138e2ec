"""URL allowlist and blocklist filtering, with verdicts propagated to every alias of a matched URL.

Redirects and canonical links identify two URLs as the same page. Aliases are grouped using distributed connected
components, so a blocked page stays blocked through any chain of aliases. Only DataFrame expressions are used.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import select_inputs, select_outputs
from spokehouse.llm.tasks import checkpoint_reliably
from spokehouse.llm.urls import address, extract_aliases, extract_host, extract_path
from spokehouse.operators.components import connected_components
from spokehouse.operators.frames import one_row, record
from spokehouse.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rules DataFrame (host, path, verdict) from pairs such as ("block", "example.org/ads/")."""
    parts = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = F.array(
        *(
            record(host=host, path=slash + rest, verdict=verdict)
            for verdict, host, slash, rest in parts
        )
    )
    return one_row(spark).select(
        F.inline(rows.cast("array<struct<host:string,path:string,verdict:string>>"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Label each row of `pages` (page_id, url, html) as allowed or blocked using `rules` (host, path, verdict).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match wins,
    and ties go to allow. An unmatched URL inherits from its aliases: it is blocked if a rule blocks at least one and
    no rule allows any. Aliases are URLs with the same normalized `address`, plus all URLs connected through canonical
    links, meta refresh tags and `redirects` (source, target), whether or not they were crawled.

    Returns page_id, host, path, rule (null if unmatched), verdict, alias_group (the minimum address among the aliases)
    and alias_rule (the alias's rule if the verdict was inherited, otherwise null).

    A URL that is null or has no `://` gets an empty host and path, has no aliases, and is allowed. Null html yields no
    aliases, and html is never truncated. Page ids are only passed through, so they may be null or duplicated. Rules and
    redirects with a null field are ignored. Empty `pages` returns no rows, and empty `rules` applies no rules.
    """
    df = select_inputs(
        pages, passthrough_cols, page_id="bigint", url="string", html="string"
    )
    edges = df.select(
        F.col("url").alias("source"),
        F.explode(extract_aliases("url", "html")).alias("target"),
    )
    if redirects is not None:
        edges = edges.union(select_inputs(redirects, source="string", target="string"))
    edges = checkpoint_reliably(edges.distinct())
    components = connected_components(
        edges.select(*(address(name).alias(name) for name in edges.columns)).dropna()
    )

    all_urls = (
        df.select("url")
        .union(edges.select(F.explode(F.array("source", "target"))))
        .dropna()
        .distinct()
    )
    matches = checkpoint_reliably(_match_longest_rules(all_urls, rules))
    # "allow" sorts before "block", so min() gives it precedence.
    group_decision = F.min(
        F.struct(
            F.col("own_verdict").alias("alias_verdict"),
            F.col("rule").alias("alias_rule"),
        )
    )
    decisions = (
        _with_alias_group(matches, components)
        .groupBy("alias_group")
        .agg(group_decision.alias("decision"))
    )

    labeled = lookup(
        _with_alias_group(df.drop("html"), components), matches, "url", "left"
    )
    labeled = lookup(
        labeled, decisions.select("alias_group", "decision.*"), "alias_group", "left"
    ).withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "verdict": F.coalesce("own_verdict", "alias_verdict", F.lit(ALLOW)),
            "alias_rule": F.when(F.isnull("rule"), F.col("alias_rule")),
        }
    )
    return select_outputs(
        labeled,
        ["page_id", "host", "path", "rule", "verdict", "alias_group", "alias_rule"],
        passthrough_cols,
    )


def _with_alias_group(urls: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(urls.withColumn("node", address("url")), components, "node", "left")
    return joined.withColumn("alias_group", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `own_verdict` per matched URL, using an equi-join on host suffixes."""
    rules = select_inputs(
        rules, host="string", path="string", verdict="string"
    ).dropna()
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    (max_labels,) = rules.agg(
        F.coalesce(F.max(F.size(F.split("domain", r"\."))), F.lit(1))
    ).first()

    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = lookup(
        parsed.withColumn("domain", F.explode(domains)),
        rules,
        "domain",
        where=F.startswith("path", "prefix"),
    )
    rule = F.concat("domain", "prefix")
    priority = record(
        length=F.length(rule),
        allows=F.col("verdict") == ALLOW,
        rule=rule,
        own_verdict=F.col("verdict"),
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.own_verdict")
    )
