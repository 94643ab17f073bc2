"""Block and allow rules for web pages, carried over to their aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import ascii_lower, broadcast_if_small
from sprintlens.llm.components import connected_components
from sprintlens.session import stored
from sprintlens.sources.tables import read_table

#: (rule, verdict); a rule is a host followed by the start of a path.
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def plain_url(url: Column) -> Column:
    """The address a site would name as canonical: no ``www.`` or ``m.``, tracking, or page suffix."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(\.html?|/)$", "")
    params = F.split(F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(params, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)=")), "&")
    return F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def address(url: Column) -> Column:
    """The URL without its fragment, which names a place inside the page."""
    return F.regexp_replace(url, "#.*$", "")


def resolved(target: Column, base: Column) -> Column:
    """A link's target as a whole address, seen from the page at ``base``; null if it leads to no other page."""
    scheme = F.regexp_extract(base, "^([^:/?#]+)://", 1)
    site = F.regexp_extract(base, "^[^:/?#]+://[^/?#]*", 0)
    path = url_path(base)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, "^.*/", 0), F.lit("")), F.lit("/"))
    joined = F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(folder, target))
    steps = F.split(F.regexp_extract(joined, "^[^?#]*", 0), "/")
    none = F.array().cast("array<string>")
    back = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    walked = F.aggregate(
        steps, none, lambda done, step: F.when(step == "..", back(done)).when(step == ".", done).otherwise(F.array_append(done, step))
    )
    # A path that ends in a step up or a dot names a folder.
    tail = F.when(F.element_at(steps, -1).isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    inside = F.concat(site, F.array_join(walked, "/"), tail, F.regexp_extract(joined, r"\?.*$", 0))
    found = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | F.startswith(target, F.lit("#")) | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, F.lit(":"), target))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path, target))
        .otherwise(inside)
    )
    return address(found)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html", by_address: bool = False) -> DataFrame:
    """``a, b``: each page's address linked to its canonical address and its redirect target.

    Targets come from ``<link rel="canonical">`` and from a refreshing
    ``<meta>`` tag, relative ones being seen from the page. With
    ``by_address``, the address itself is taken to name its canonical form as
    well (:func:`plain_url`), which is a guess. A null address gives no link.
    """
    url, html = F.col(url_col), F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    canonical_tag = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    refresh_tag = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0)
    targets = [
        resolved(F.regexp_extract(canonical_tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1), url),
        resolved(F.regexp_extract(refresh_tag, r"(?i)\burl=[\"']?([^\"'\s>]+)", 1), url),
        *([plain_url(url)] if by_address else []),
    ]
    links = pages.where(url.isNotNull()).select(address(url).alias("a"), F.explode(F.array(*targets)).alias("b"))
    return links.where("b is not null").distinct()


def matched_rules(urls: DataFrame, rules: DataFrame, url_col: str) -> DataFrame:
    """``urls`` with ``rule_match``: the longest fitting rule and its verdict, or null.

    ``rules`` has ``rule`` and ``verdict``. Rules are looked up once for each
    host and its parent domains, not for each page, and only hosts with a rule
    are joined with the pages.
    """
    by_domain = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(
            F.length("rule").alias("size"),
            "rule",
            "verdict",
            F.expr("substr(rule, locate('/', rule))").alias("path"),
        ).alias("found"),
    )
    urls = urls.withColumn("_host", url_host(F.col(url_col)))
    parents = urls.select("_host").distinct().withColumn("domain", F.explode(_domains(F.col("_host"))))
    by_host = parents.join(by_domain, "domain").groupBy("_host").agg(F.collect_list("found").alias("_found"))
    by_host = broadcast_if_small(stored(by_host, "host-rules"))
    path = url_path(F.col(url_col))
    fitting = F.filter("_found", lambda r: F.startswith(path, r["path"]))
    return (
        urls.join(by_host, "_host", "left")
        .withColumn("rule_match", F.array_max(fitting))
        .drop("_host", "_found")
    )


def _domains(host: Column) -> Column:
    """The host and every parent domain of it."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n), "."))


def judge_pages(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    by_address: bool = False,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A page that a rule fits gets that rule's verdict, the longest rule winning.
    Any other page gets the verdict of its aliases: allow if a rule allows one
    of them, else block if a rule blocks one, else allow. A null address, or
    one without ``://``, has an empty host and path, fits no rule and is
    allowed. Repeated rows are judged alike; further columns are ignored. An
    empty table gives no rows. ``by_address`` is that of :func:`alias_links`.
    """
    pages = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html")
    )
    aliases = stored(connected_components(alias_links(pages, by_address=by_address)), "aliases")
    ruled = matched_rules(aliases, rules, "node").where("rule_match is not null")
    verdict = F.col("rule_match.verdict")
    by_group = ruled.groupBy("component").agg(
        F.when(F.max(verdict == "allow"), "allow").otherwise("block").alias("alias_verdict")
    )
    inherited = aliases.join(by_group, "component").select(F.col("node").alias("address"), "alias_verdict")
    own = matched_rules(pages.select("page_id", "url"), rules, "url")
    url = F.coalesce("url", F.lit(""))
    return own.withColumn("address", address(F.col("url"))).join(inherited, "address", "left").select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.col("rule_match.rule").alias("rule"),
        F.coalesce(verdict, "alias_verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address in ``pages`` judged by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(read_table(spark, data_dir, "pages"), rules)
