"""Block and allow rules for web pages that also reach a page's other addresses.

A page that redirects to another, or names another as its canonical address, is the same page under a second name. Spark
joins such addresses to classes, the connected components of all links. A rule that fits one address of a class then decides for
those that no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import fresh_names, materialize
from furrow.llm.near_duplicates import components

ALLOW, BLOCK = "allow", "block"
#: Host names under which sites often serve the same pages again.
TWIN_HOSTS = r"^(www|m)\."
#: Query parameters that tell where a visitor came from, not which page to show.
TRACKING = r"(^|&)(utm_[^=&]*|fbclid|gclid|ref)=[^&]*"
_VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The url as a server sees it: host in lower case, no fragment. Null without ``://``."""
    scheme, query = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1)), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(scheme, F.lit("://"), host_of(url), path_of(url), query))


def usual_address(url: Column) -> Column:
    """Where sites commonly redirect other forms of an address: https, the bare host, no slash at the end, no tracking parameters."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, "^&", "")
    bare = F.concat(F.lit("https://"), F.regexp_replace(host_of(url), TWIN_HOSTS, ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(url.contains("://"), F.concat(bare, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def _attribute(tag: Column, name: str) -> Column:
    return F.regexp_replace(F.trim(F.trim(F.regexp_extract(tag, rf"(?is)[\s\"']{name}{_VALUE}", 1), F.lit("\"'"))), "(?i)&amp;", "&")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` addresses: the canonical links and page refreshes in the markup, and the usual redirect of each url.

    Comments and scripts don't count. A relative target is read from the page's folder. Pages without a readable url have no links.
    """
    page = pages.select(F.col(url).alias("url"), F.col(html).alias("html")).filter(F.col("url").contains("://"))
    usual = page.select(address(F.col("url")).alias("source"), usual_address(F.col("url")).alias("target"))
    markup = F.regexp_replace("html", r"(?is)<!--.*?-->|<(script|style|textarea)\b.*?</\1", " ")
    tag = page.filter(F.col("html").rlike(r"(?i)canonical|http-equiv")).select("url", F.explode(F.regexp_extract_all(markup, F.lit(r"(?is)<(?:link|meta)\s[^>]*>"), F.lit(0))).alias("tag"))
    canonical = F.when(F.lower(_attribute(F.col("tag"), "rel")).rlike(r"(^|\s)canonical(\s|$)"), _attribute(F.col("tag"), "href"))
    refresh = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh", F.regexp_extract(_attribute(F.col("tag"), "content"), r"(?is)url\s*=\s*['\"]?([^'\"]*)", 1))
    named = tag.select("url", F.trim(F.coalesce(canonical, refresh)).alias("to")).filter("to <> ''")
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.regexp_extract(path_of(F.col("url")), r"(?s)^(.*/)", 1))
    absolute = (
        F.when(F.col("to").contains("://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(F.regexp_extract("url", r"(?s)^(.*?:)//", 1), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), "to"))
    )
    return usual.union(named.select(address(F.col("url")), address(absolute)))


def fitting_rule(addresses: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """``key``, ``rule`` and ``action`` of the longest rule that fits each address by host and path; others give no row."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    of_host = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "action")
    fits = addresses.select(key, "path", F.explode(domains).alias("domain")).join(of_host, "domain").filter(F.col("path").startswith(F.col("start")))
    rule = F.concat("domain", "start")
    best = fits.groupBy(key).agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("action") == ALLOW).alias("allows"), rule.alias("rule"))).alias("best"))
    return best.select(key, "best.rule", F.when(F.col("best.allows"), ALLOW).otherwise(BLOCK).alias("action"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The columns of ``pages``, and ``host``, ``path``, ``rule`` and ``verdict`` (renamed with an underscore if taken).

    ``links`` has ``source`` and ``target`` addresses of one page; ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    hosts below it if the path starts with the rule's. The longest fitting rule decides; of equally long ones an allowing one. A page without a rule
    takes over the decision of its other addresses: allowed if a rule allows any of them, else blocked if one is blocked, else
    allowed. Pages with a null or unreadable url have an empty host and path, and no other addresses. Repeated
    pages get the same verdict, and an empty table stays empty.
    """
    host, path, rule, verdict, node = fresh_names(pages, "host", "path", "rule", "verdict", "address_hash")
    node_of = lambda text: F.unhex(F.md5(text))
    ends = links.filter("source is not null and target is not null")
    ends = materialize(ends.select(node_of(F.col("source")).alias("a"), node_of(F.col("target")).alias("b"), "source", "target"), "page-links")
    labels = components(ends.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    told = pages.select(address(F.col(url)).alias("at")).union(ends.select("source")).union(ends.select("target")).filter("at is not null").distinct()
    ruled = materialize(fitting_rule(told.select(node_of(F.col("at")).alias("node"), host_of(F.col("at")).alias("host"), path_of(F.col("at")).alias("path")), rules, "node"), "fitting-rules")
    classes = ruled.join(labels, "node").groupBy("label").agg(F.max(F.col("action") == ALLOW).alias("allows"))
    inherited = labels.join(classes, "label").select("node", F.when(F.col("allows"), ALLOW).otherwise(BLOCK).alias("inherited"))
    known = ruled.join(inherited, "node", "full").select(F.col("node").alias("of"), F.struct("rule", F.coalesce("action", "inherited").alias("verdict")).alias("known"))

    of, facts = fresh_names(pages, "of", "known")
    known = known.select(F.col("of").alias(of), F.col("known").alias(facts))
    judged = pages.withColumn(node, node_of(address(F.col(url)))).join(known, F.col(node) == F.col(of), "left")
    return judged.select(
        *pages.columns, host_of(F.col(url)).alias(host), path_of(F.col(url)).alias(path),
        F.col(f"{facts}.rule").alias(rule), F.coalesce(F.col(f"{facts}.verdict"), F.lit(ALLOW)).alias(verdict),
    )
