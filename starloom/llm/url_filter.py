"""URL blocklist and allowlist filtering that redirects and canonical links cannot bypass."""

from collections.abc import Iterable
from functools import partial
from html import unescape
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
)

from starloom.llm.corpus import (
    checkpoint,
    decodable_text,
    checkpoint_and_clean_up,
    text_or_empty,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import salted_join

BROADCAST_RULE_BYTES = 16 << 20

# Comments and scripts are matched but not captured, so that tags inside them are ignored.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_LINK_TARGET_PATTERN = (
    r"""(?is)^(?:link(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref"""
    r"""|meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[\s;,]url)\s*=[\s"']*([^\s"']+)"""
)


def build_url_rules(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame of ``rule`` and ``verdict`` from rules such as ``example.com/private/``."""
    rules = [(rule, "block") for rule in block] + [(rule, "allow") for rule in allow]
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["rule", "verdict"]))


def _extract_host(address: Column | str) -> Column:
    return translate(
        regexp_extract(address, "^[^/?]*", 0), ascii_uppercase, ascii_lowercase
    )


def _path(address: Column | str) -> Column:
    return regexp_extract(address, "^[^/?]*([^?]*)", 1)


def normalise_url(url_col: str) -> Column:
    """Strip the scheme and fragment and lowercase the host. URLs without ``://`` become empty."""
    address = regexp_extract(text_or_empty(url_col), "://([^#]*)", 1)
    return concat(_extract_host(address), regexp_replace(address, "^[^/?]*", ""))


def _resolve_url(base: str, target: str) -> str | None:
    try:
        return urljoin(base, unescape(target))
    except ValueError:
        return None


def _extract_link_targets() -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh tags."""
    tags = regexp_extract_all(decodable_text("html"), lit(_LINK_TAG_PATTERN), 1)
    return array_remove(
        transform(tags, lambda tag: regexp_extract(tag, _LINK_TARGET_PATTERN, 1)), ""
    )


def _extract_declared_links(pages: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def resolve_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, bases.to_pylist(), targets.to_pylist()), pa.string()
        )

    links = pages.select("url", explode("targets").alias("target"))
    return links.withColumn("target", resolve_urls("url", "target"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` per distinct matched ``address``."""
    parsed_rules = rules.where(col("verdict").isin("allow", "block")).select(
        _extract_host("rule").alias("domain"),
        _path("rule").alias("prefix"),
        "rule",
        "verdict",
    )
    parsed_rules, rule_count, metrics = checkpoint(
        parsed_rules.where("domain != ''").distinct(),
        labels=F.max(size(split("domain", r"\."))),
        size=F.sum(2 * octet_length("rule") + 64),
    )
    depths = range(1, metrics["labels"] + 1) if rule_count else [1]
    domains = array_distinct(array(*(substring_index("host", ".", -n) for n in depths)))
    address_domains = addresses.withColumn("host", _extract_host("address")).withColumn(
        "domain", explode(domains)
    )
    if not rule_count or metrics["size"] <= BROADCAST_RULE_BYTES:
        candidates = address_domains.join(broadcast(parsed_rules), "domain")
    else:
        candidates = salted_join(
            address_domains, parsed_rules, ["domain"], ["address"], "inner"
        )
    priority = struct(length("rule"), col("verdict") == "allow", "rule", "verdict")
    matches_by_address = candidates.where(
        startswith(_path("address"), "prefix")
    ).groupBy("address")
    return matches_by_address.agg(F.max(priority).alias("best")).select(
        "address", "best.rule", "best.verdict"
    )


def _find_blocked_aliases(links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Map each ``address`` to the smallest blocked address in its connected component, if any."""
    components = connected_components(links).toDF("address", "root")
    components = components.union(components.select("root", "root").distinct())
    blocked = components.join(verdicts.where("verdict = 'block'"), "address")
    blocked_components = blocked.groupBy("root").agg(F.min("address").alias("alias_of"))
    return salted_join(
        components, blocked_components, ["root"], ["address"], "inner"
    ).drop("root")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url`` and that URL's aliases.

    A rule from ``build_url_rules`` matches its host and all subdomains by path prefix. The longest
    matching rule applies, and ``allow`` wins ties. An unmatched URL is blocked if any chain of
    links, in either direction, connects it to a blocked URL, and is allowed otherwise. An explicit
    ``allow`` is therefore never overridden by a link, but does not propagate to aliases. Links come
    from the canonical links and meta refresh tags in ``html``, and from the ``url`` and ``target``
    columns of ``redirects``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row, plus the blocked
    address as ``alias_of`` if a link determined the verdict. A URL that is null or has no ``://``
    has an empty host and path and no links, and is allowed. Null html, rules and links are ignored,
    as are other columns. Every row is classified, including those with null or duplicate IDs. Empty
    input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id",
        decodable_text("url").alias("url"),
        normalise_url("url").alias("address"),
        _extract_link_targets().alias("targets"),
        monotonically_increasing_id().alias("row"),
    )
    parsed_pages = checkpoint(parsed_pages).rows
    links = _extract_declared_links(parsed_pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.select(
        normalise_url("url").alias("address"), normalise_url("target").alias("target")
    )
    links = checkpoint(links.where("address != '' AND target NOT IN ('', address)"))

    linked_addresses = links.rows.select(
        explode(array("address", "target")).alias("address")
    )
    verdicts = checkpoint(
        _match_rules(parsed_pages.select("address").union(linked_addresses), rules)
    ).rows
    if links.size:
        aliases = checkpoint_and_clean_up(
            pages.sparkSession, partial(_find_blocked_aliases, links.rows, verdicts)
        )
        verdicts = verdicts.join(aliases, "address", "full")
    else:
        verdicts = verdicts.withColumn("alias_of", lit(None).cast("string"))
    return salted_join(parsed_pages, verdicts, ["address"], ["row"]).select(
        "page_id",
        _extract_host("address").alias("host"),
        _path("address").alias("path"),
        "rule",
        expr("coalesce(verdict, if(alias_of IS NULL, 'allow', 'block')) AS verdict"),
        expr("if(rule IS NULL, alias_of, NULL) AS alias_of"),
    )
