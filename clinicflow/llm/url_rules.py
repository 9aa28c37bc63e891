"""Allow and block rules for URLs, matched by a sorted sweep.

A rule covers a host with its subdomains and all paths below its own. Under one host, the paths a
prefix covers are an interval of sorted keys, and the intervals of nested rules are nested. A
sweep over the sorted keys therefore keeps the active rules on a stack, and the top of the stack
is the longest rule that fits. Hosts are written in reverse, so neighbours in the order are
related sites. Everything here is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.common import last_before
from clinicflow.session import shared_dir


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """The path as written, without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: str) -> Column:
    return F.reverse(F.split(F.col(host), r"\."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """``(site, at, top)``: from key ``at`` of a site on, the longest active rule, or null.

    The n-th place of the stack holds the latest rule that began at depth n, also after the
    rules above it have ended.
    """
    # Of repeated rules that disagree, the one that blocks holds.
    named = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    named = named.select(F.array_join(_labels("host"), ".").alias("site"), F.encode("path", "utf-8").alias("key"),
                         F.struct("host", "path", "verdict").alias("rule"))
    starts = named.select("site", F.col("key").alias("at"), F.lit(1).alias("step"), "rule")
    # No UTF-8 text holds this byte, so it sorts after all that begins with the key.
    ends = named.select("site", F.concat("key", F.unhex(F.lit("FF"))).alias("at"), F.lit(-1).alias("step"),
                        F.lit(None).cast(named.schema["rule"].dataType).alias("rule"))
    deep = starts.unionByName(ends).withColumn("depth", F.sum("step").over(Window.partitionBy("site").orderBy("at")))
    place = Window.partitionBy("site", "depth").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return deep.select("site", "at", F.when(F.col("depth") > 0, F.last("rule", ignorenulls=True).over(place)).alias("top"))


def judge(pages: DataFrame, id_col: str, url_col: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits decides; where
    none fits, ``rule`` is null and the verdict ``default``. A null URL, or one without ``://``,
    has an empty host and path. Repeated rows are each judged. A host that many pages share is
    spread over tasks, since keys are dealt out by range with the row as tie-breaker.
    """
    shared_dir(pages.sparkSession)
    deepest = rules.agg(F.max(F.size(_labels("host")))).first()[0] or 1
    urls = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path")).checkpoint()
    # The checkpoint fixes the rows' places, so they can be numbered by them.
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    labels = _labels("host")
    sites = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    points = urls.select("*", F.explode(sites).alias("site"), F.encode("path", "utf-8").alias("at"))
    swept = last_before(_boundaries(rules).unionByName(points, allowMissingColumns=True),
                        [F.col("site"), F.col("at"), F.col("row").asc_nulls_first()],
                        F.when(F.col("row").isNull(), F.struct("site", "top")), "active")
    top = F.when(F.col("active.site") == F.col("site"), F.col("active.top"))
    found = (swept.where(F.col("row").isNotNull()).withColumn("top", top).groupBy("row", "id", "host", "path")
             .agg(F.max_by("top", F.struct(F.length("top.host") + F.length("top.path"), F.length("top.host"))).alias("top")))
    return found.select("id", "host", "path", F.concat("top.host", "top.path").alias("rule"),
                        F.coalesce("top.verdict", F.lit(default)).alias("verdict"))
