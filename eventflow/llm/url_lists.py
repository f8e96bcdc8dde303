"""Judging captured pages by URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import shared_folder


#: Scheme, user and host; the host ends before a port, path, query or fragment. Real URLs break stricter rules.
URL = "^\\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#\\\\]*@)?(\\[[^\\]]*\\]|[^/?#:\\\\]*)"


def host_of(url: str) -> Column:
    """The lower-case host of a URL, null where there is none."""
    return F.nullif(F.rtrim(F.lower(F.trim(F.regexp_extract(url, URL, 1))), F.lit(".")), F.lit(""))


def domains_of(host: str) -> Column:
    """A host and every domain above it: a.b.com, b.com, com."""
    parts = F.split(host, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def listed_intervals(changes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Validity intervals of list entries, by domain and day.

    ``changes`` has list_name, domain, changed_at and listed. For each domain and day in ``wanted`` the
    result has the intervals in which a list held the domain on that day. An interval that began on an
    earlier day is carried over from the last day with a change, so only one row per domain and
    day is ordered, however many changes and captures a domain has.
    """
    days = changes.groupBy("list_name", "domain", F.to_date("changed_at").alias("day")).agg(
        F.sort_array(F.collect_set(F.struct("changed_at", "listed"))).alias("changes")
    )
    asked = days.select("list_name", "domain").distinct().join(wanted, "domain").select("list_name", "domain", "day", F.array().cast(days.schema["changes"].dataType).alias("changes"))
    rows = days.union(asked).groupBy("list_name", "domain", "day").agg(F.max("changes").alias("changes"))
    before = Window.partitionBy("list_name", "domain").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.when(F.size("changes") > 0, F.element_at("changes", -1)), ignorenulls=True).over(before)
    known = rows.withColumn("carried", carried).select("*", F.array_compact(F.concat(F.array("carried"), "changes")).alias("all"))
    spans = F.transform("all", lambda x, i: F.struct(
        x["listed"].alias("listed"), x["changed_at"].alias("start"), F.get("all", i + 1)["changed_at"].alias("end"), F.col("list_name").alias("list_name")
    ))
    return known.select("domain", "day", F.filter(spans, lambda x: x["listed"]).alias("intervals")).where("size(intervals) > 0")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add host and blocked_by (names of the lists that held the page's host or a domain above it at fetch time).

    ``captures`` has url and fetched_at; ``entries`` has list_name, domain, changed_at and listed (true
    where the list takes the domain in, false where it drops it). A change holds from its own time on; of
    two at the same time, taking in wins. Captures without a host or a time are on no list. Entries
    with a null in any column are left out. Repeated rows change nothing; every capture comes back once.
    """
    changes = (
        entries.select("list_name", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
        .groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    )
    dated = captures.drop("host", "blocked_by").withColumn("host", host_of("url"))
    day = F.to_date("fetched_at")
    hosts = dated.where("host is not null and fetched_at is not null").select("host", day.alias("day")).distinct()
    named = hosts.withColumn("domain", F.explode(domains_of("host")))
    active = named.join(listed_intervals(changes, named.select("domain", "day").distinct()), ["domain", "day"])
    by_host = active.groupBy(F.col("host").alias("on_host"), F.col("day").alias("on_day")).agg(F.flatten(F.collect_list("intervals")).alias("intervals"))
    # Written first, so that the join deals out both sides and can split a host with very many captures.
    shared_folder(captures.sparkSession)
    by_host = by_host.checkpoint()
    held = F.filter("intervals", lambda x: (x["start"] <= F.col("fetched_at")) & (x["end"].isNull() | (x["end"] > F.col("fetched_at"))))
    names = F.sort_array(F.array_distinct(F.coalesce(held["list_name"], F.array().cast("array<string>"))))
    joined = dated.join(by_host, (F.col("host") == F.col("on_host")) & (day == F.col("on_day")), "left")
    return joined.withColumn("blocked_by", names).drop("on_host", "on_day", "intervals")
