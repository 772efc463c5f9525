"""Decides for every web capture whether its host was on a filter list when it was fetched.

Lists change: a domain is added, removed, added again. Dated entries become
validity intervals, and each capture is judged by the intervals of its host and
the domains above it at the time of its fetch, not by today's list. Everything
is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, valid_from, valid_to) from dated entries (domain, list, dated, listed).

    An entry holds from its date until the domain's next entry in the same list;
    ``valid_to`` is exclusive, and null for the last. Of entries for one domain,
    list and date, a removal (listed false) wins. Entries with a null count for nothing.
    """
    entries = entries.select(F.regexp_replace(F.lower("domain"), r"^\.|\.$", "").alias("domain"), "list", "dated", "listed")
    known = entries.dropna().groupBy("domain", "list", "dated").agg(F.min("listed").alias("listed"))
    until = F.lead("dated").over(Window.partitionBy("domain", "list").orderBy("dated"))
    return known.withColumn("valid_to", until).where("listed").select("domain", "list", F.col("dated").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures (capture_id, url, fetched) with host, blocked and the entry that decided.

    ``domain``, ``list`` and ``valid_from`` name the active entry closest to the
    host, ties to the lesser list name; they are null for a capture that passes.
    A capture without a host or fetch time passes. Every row of ``captures``
    returns once; its other columns are left out.
    """
    captures = captures.select("capture_id", "url", "fetched", host_of(F.col("url")).alias("host"))
    # Each host is matched once, so a host with most of the captures costs no more than another.
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    hosts = captures.select("host").where("host is not null").distinct().withColumn("domain", F.explode(domains))
    by_host = (
        hosts.join(list_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct((-F.length("domain")).alias("rank"), "list", "valid_from", "valid_to", "domain"))).alias("intervals"))
    )
    active = F.filter(
        "intervals",
        lambda i: (i["valid_from"] <= F.col("fetched")) & (i["valid_to"].isNull() | (F.col("fetched") < i["valid_to"])),
    )
    judged = captures.join(by_host, "host", "left").withColumn("entry", F.get(active, F.lit(0)))
    return judged.select(
        "capture_id", "url", "fetched", "host", F.col("entry").isNotNull().alias("blocked"), "entry.domain", "entry.list", "entry.valid_from"
    )
