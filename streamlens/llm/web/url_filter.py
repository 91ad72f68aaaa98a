"""Filter pages by applying allow and block rules to their URLs and URL aliases.

A blocked page is often reachable through other URLs. Redirects and canonical links form a graph
whose connected components are alias classes. A block propagates to its entire class unless a URL
in that class is explicitly allowed. Implemented entirely with DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.frames import Store, with_join_hint, scratch_tables, materialize
from streamlens.llm.web.markup import extract_alias_urls
from streamlens.llm.web.urls import (
    ascii_lower,
    extract_host,
    extract_path,
    resolve_url,
    normalize_url,
)

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``rules`` against every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule has a ``verdict`` (``allow`` or ``block``) and matches URLs on its ``host`` or any
    subdomain that have its ``path`` prefix. The longest rule wins, and ``allow`` wins ties.
    A page that matches a rule gets that verdict. An unmatched page is blocked if its alias class,
    including uncrawled URLs, has a blocked URL and no allowed one. ``redirects`` (``url``,
    ``target``) adds edges that are not in the HTML, such as HTTP redirects.

    The output has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and, for
    an inherited block, ``blocked_alias``. A URL that is null or has no host has empty parts and no
    aliases, and is allowed. Duplicate rows and null ids are evaluated normally. Rules without a
    host or verdict are ignored, and a null rule path matches every path.
    """
    with scratch_tables(pages.sparkSession, "url-filter") as store:
        references = extract_alias_urls("html").alias("references")
        crawled_df = store(pages.select("page_id", "url", references))
        links_df = crawled_df.select(
            "url", F.explode("references").alias("reference")
        ).select("url", resolve_url(F.col("url"), F.col("reference")).alias("target"))
        links_df = store(
            links_df
            if redirects is None
            else links_df.union(redirects.select(links_df.columns))
        )
        edges_df = links_df.select(
            normalize_url("url").alias("left"), normalize_url("target").alias("right")
        )
        evaluated_df = store(
            _with_best_rule(
                store(_collect_url_parts(crawled_df, links_df)), rules, store
            )
            .join(with_join_hint(connected_components(edges_df, store)), "node", "left")
            .withColumn("alias_class", F.coalesce("component", "node"))
        )
        inherited_block = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
        verdict = F.coalesce(
            "verdict", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        )
        verdicts_df = (
            evaluated_df.filter("is_page")
            .join(
                with_join_hint(store(_find_blocked_classes(evaluated_df))),
                "alias_class",
                "left",
            )
            .withColumns({"verdict": verdict, "blocked_alias": inherited_block})
            .select(
                "page_id",
                "host",
                "path",
                "rule",
                "verdict",
                "alias_class",
                "blocked_alias",
            )
        )
        return materialize(verdicts_df, "url-verdicts")


def _collect_url_parts(crawled_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the host, path and normalized URL of every page, link source and link target."""
    linked_urls_df = links_df.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    return (
        crawled_df.select("page_id", "url", F.lit(True).alias("is_page"))
        .unionByName(linked_urls_df, allowMissingColumns=True)
        .withColumns(
            {
                "host": extract_host("url"),
                "path": extract_path("url"),
                "node": normalize_url("url"),
            }
        )
        .drop("url")
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame, store: Store) -> DataFrame:
    """Add ``rule`` and its ``verdict``. Rules are looked up once per host, not once per URL."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    priority = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        (F.col("verdict") == ALLOW).alias("allows"),
        F.concat(host, path).alias("name"),
        path.alias("path"),
        "verdict",
    )
    valid_rules_df = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    ranked_rules_df = store(
        valid_rules_df.select(host.alias("domain"), priority.alias("rule"))
    )
    max_labels = (
        ranked_rules_df.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    )

    n_labels = F.explode(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels)))
    )
    host_rules_df = store(
        urls.select("host")
        .distinct()
        .withColumn("labels", n_labels)
        .withColumn("domain", F.expr("substring_index(host, '.', -labels)"))
        .join(with_join_hint(ranked_rules_df), "domain")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    return urls.join(with_join_hint(host_rules_df), "host", "left").select(
        *urls.columns,
        best_rule["name"].alias("rule"),
        best_rule["verdict"].alias("verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _find_blocked_classes(evaluated_df: DataFrame) -> DataFrame:
    """Return the alias classes whose unmatched URLs inherit a block, each with one blocked URL."""
    verdict = F.col("verdict")
    return (
        evaluated_df.filter(F.col("alias_class").isNotNull())
        .groupBy("alias_class")
        .agg(
            F.min(F.when(verdict == BLOCK, F.col("node"))).alias("blocked_alias"),
            (F.bool_or(verdict.isNull()) & F.bool_and(verdict == BLOCK)).alias(
                "spreads"
            ),
        )
        .filter("spreads")
        .drop("spreads")
    )
