"""Filter pages with URL allow/block rules and propagate blocks to URL aliases.

Redirects and canonical links indicate that two URLs serve the same content. Connected components over those edges
propagate a block to every alias, regardless of chain length. A URL that a rule explicitly allows stays allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from shelfwise.llm.documents import ascii_lower, bind_once
from shelfwise.operators.graph import connected_components
from shelfwise.operators.skew import splittable
from shelfwise.scratch import keeping_only_result, materialize, save

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?i)^link(?=\s)[^<>]*\srel\s*=\s*["']?canonical\b"""
_REFRESH = r"""(?i)^meta(?=\s)[^<>]*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"']+)"""
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|gclid|fbclid)="


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page (``page_id``, ``url``, ``html``) against ``rules`` (``action``, ``host``, ``path``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest matching rule
    sets the ``verdict``; allow wins ties. A page with no matching rule is blocked if a rule blocks any of its aliases,
    crawled or not; ``blocked_alias`` is then the smallest such URL. All other pages are allowed.

    Aliases come from canonical links and meta refreshes in the HTML, from ``redirects`` (``url``, ``target``) if given,
    and from URLs that are equal after ``normalize_url``. ``alias_group`` is the smallest normalized URL in the group.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null HTML has no
    links, and incomplete rules never match. Each input row yields one output row; other columns are not read.
    """
    url = col("url").cast("string")
    parsed_pages = materialize(
        pages.select(
            "page_id", url, _extract_alias_targets(col("html"), url).alias("targets")
        )
    )
    links = parsed_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(
            redirects.select("url", resolve_url(col("target"), url).alias("target"))
        )
    all_urls = parsed_pages.select("url").union(
        links.select(explode(array("url", "target")))
    )
    rule_matches = materialize(_find_best_rules(all_urls, rules))
    groups = alias_groups(links)

    def with_alias_group(urls: DataFrame) -> DataFrame:
        joined = urls.withColumn("address", normalize_url(url)).join(
            groups, "address", "left"
        )
        return joined.withColumn("alias_group", coalesce("alias_group", "address"))

    blocked_groups = (
        with_alias_group(rule_matches.filter(col("action") == BLOCK))
        .groupBy("alias_group")
        .agg(F.min("url").alias("culprit"))
    )
    inherited_action = when(col("culprit").isNotNull(), BLOCK).otherwise(ALLOW)
    return (
        with_alias_group(parsed_pages.join(rule_matches, "url", "left"))
        .join(splittable(blocked_groups), "alias_group", "left")
        .select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            "rule",
            coalesce("action", inherited_action).alias("verdict"),
            "alias_group",
            when(col("rule").isNull(), col("culprit")).alias("blocked_alias"),
        )
    )


@keeping_only_result
def alias_groups(links: DataFrame) -> DataFrame:
    """Map each ``address`` linked (``url``, ``target``) to another to the smallest one in its connected component."""
    endpoints = links.select(
        normalize_url(col("url")).alias("src"),
        normalize_url(col("target")).alias("dst"),
    )
    edges = endpoints.filter(col("src") != col("dst"))
    addresses = edges.select(explode(array("src", "dst")).alias("address")).distinct()
    nodes = materialize(addresses.withColumn("node", monotonically_increasing_id()))
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(nodes.toDF(endpoint, "node"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    components = materialize(
        nodes.join(connected_components(nodes.select("node"), edges), "node")
    )
    group_names = components.groupBy("label").agg(F.min("address").alias("alias_group"))
    return components.join(splittable(group_names), "label").select(
        "address", "alias_group"
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to a slash, question mark or hash."""
    return ascii_lower(_extract_or_empty(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL by stripping the parts that routine redirects change. Return null if it has no host.

    Strips the scheme, ``www.``, a default port, a trailing slash, tracking parameters and the fragment.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    parameters = split(_extract_or_empty(url, r"^[^?#]*\?([^#]*)"), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)),
        "&",
    )
    path_and_query = concat_ws(
        "?", regexp_replace(extract_path(url), r"/\z", ""), nullif(query, lit(""))
    )
    return concat(nullif(host, lit("")), path_and_query)


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url`` and return the absolute URL."""
    origin = _extract_or_empty(base_url, "^([^/?#]*://[^/?#]*)")
    base_dir = coalesce(
        nullif(_extract_or_empty(extract_path(base_url), "(?s)^(.*/)"), lit("")),
        lit("/"),
    )
    path = concat(
        when(link.startswith("/"), "").otherwise(base_dir),
        _extract_or_empty(link, "^([^?#]*)"),
    )
    return (
        when(link.isNull() | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"),
            concat(_extract_or_empty(base_url, "^([^/?#]*:)//"), link),
        )
        .when(link.startswith("#") | (link == ""), base_url)
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(path),
                _extract_or_empty(link, "(?s)^[^?#]*(.*)"),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _extract_alias_targets(html: Column, url: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        link = when(tag.rlike(_CANONICAL), _extract_or_empty(tag, _HREF)).when(
            tag.rlike(_REFRESH), _extract_or_empty(tag, _REFRESH_URL)
        )
        return bind_once(
            replace(link, lit("&amp;"), lit("&")), lambda link: resolve_url(link, url)
        )

    return array_distinct(
        array_compact(
            transform(regexp_extract_all(html, lit(_LINK_OR_META), 1), extract_target)
        )
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each distinct URL that matches a rule.

    Both joins are equi-joins: first on each suffix of the URL's host, then on its path truncated to each prefix length
    used by that suffix's rules. The cost does not grow with the number of rules per host.
    """
    action = when(col("action").isin(ALLOW, BLOCK), col("action")).otherwise(
        raise_error(concat(lit("A rule must allow or block, not "), "action"))
    )
    normalized_rules = rules.dropna(subset=["action", "host", "path"]).select(
        action.alias("action"),
        ascii_lower(col("host")).alias("suffix"),
        col("path").alias("prefix"),
    )
    saved_rules = save(
        normalized_rules.filter(col("suffix") != ""),
        depth=F.max(size(split("suffix", r"\."))),
    )
    depths = range(1, (saved_rules.measures["depth"] or 1) + 1)
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    rule = concat("suffix", "prefix")
    priority = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        urls.select(
            "url",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
        )
        .withColumn("suffix", explode(suffixes))
        .join(
            materialize(
                saved_rules.rows.select(
                    "suffix", length("prefix").alias("length")
                ).distinct()
            ),
            "suffix",
        )
        .withColumn("prefix", left("path", "length"))
        .join(saved_rules.rows, ["suffix", "prefix"])
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.action")
    )
