"""URL filtering against lists that change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_name(host: Column) -> Column:
    """A host in lower case, without the dot that may end a full name."""
    return F.regexp_replace(F.lower(host), r"\.+$", "")


def url_keys(url: Column) -> Column:
    """What a list entry can name of a URL: its host and every parent domain, alone and with each leading part of the path."""
    host = host_name(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    labels = F.split(host, r"\.")
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.array_join(F.slice(steps, F.lit(1), i + 1), "/"))
    prefixes = F.flatten(F.transform(domains, lambda domain: F.transform(paths, lambda path: F.concat_ws("/", domain, path))))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes of lists into the intervals in which each entry was active.

    ``entries`` has ``list_name``, ``action`` (``block`` or ``allow``), ``pattern`` (a domain or
    a domain with a path), ``change`` (``add`` or ``remove``) and ``changed_at``.  A change holds
    from its time until the next change of the same entry; of changes at one time a removal
    counts.  Rows with a NULL pattern or time are left out.  Case counts in a path, not in a host;
    a slash at the end and repeated ones count for nothing.
    """
    entry = ["list_name", "action", "pattern"]
    order = Window.partitionBy(*entry).orderBy("changed_at")
    steps = F.filter(F.split("pattern", "/"), lambda s: s != "")
    pattern = F.array_join(F.transform(steps, lambda s, i: F.when(i == 0, host_name(s)).otherwise(s)), "/")
    changes = entries.where("pattern is not null and changed_at is not null").withColumn("pattern", pattern).groupBy(*entry, "changed_at").agg(F.max("change").alias("change"))
    return changes.withColumn("until", F.lead("changed_at").over(order)).where("change = 'add'").select(
        "list_name", "action", "pattern", F.col("changed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    Adds ``blocked``, ``list_name`` and ``pattern`` (of the entry that decided; NULL without
    one); columns of these names are replaced.  The longest matching pattern decides, and at
    equal length an ``allow`` entry, then the list's and the pattern's order.  A capture without a URL, host or time
    is not blocked.

    Captures that share URL and time are judged once, and the result is joined back to all of
    them; no task needs the captures of a host together.
    """
    judged = captures.select(F.col(url_col).alias("__url"), F.col(time_col).alias("__at")).where("__url is not null and __at is not null").distinct()
    keys = judged.select("__url", "__at", F.explode(url_keys(F.col("__url"))).alias("__key"))
    active = validity_intervals(entries)
    hit = keys.join(active, (F.col("__key") == F.col("pattern")) & (F.col("__at") >= F.col("since")) & (F.col("until").isNull() | (F.col("__at") < F.col("until"))))
    rank = F.struct(F.length("pattern").alias("length"), (F.col("action") == "allow").alias("allow"), "list_name", "pattern")
    verdicts = hit.groupBy("__url", "__at").agg(F.max(rank).alias("__by"))
    kept = captures.drop("blocked", "list_name", "pattern")
    joined = kept.join(verdicts, (kept[url_col] == F.col("__url")) & (kept[time_col] == F.col("__at")), "left")
    return joined.withColumns({
        "blocked": F.coalesce(~F.col("__by.allow"), F.lit(False)), "list_name": F.col("__by.list_name"), "pattern": F.col("__by.pattern"),
    }).drop("__url", "__at", "__by")
