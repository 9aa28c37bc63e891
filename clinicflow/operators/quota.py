"""Request quotas over a request log.

Each request gets a rule by the first matching path pattern. Per (client, endpoint) a window
opens at the first request with no open window and covers [start, start + window] inclusive;
inside it requests are allowed while fewer than the rule's limit were allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import shared_dir

# Quota rules, first match wins: (rule, path substrings, limit, window minutes). The match is
# case-sensitive on the stored path; the last rule is the default.
QUOTA_RULES = [
    ("auth", ["/api/auth/"], 5, 15),
    ("export", ["export"], 10, 60),
    ("ml", ["/api/ml/"], 20, 60),
    ("upload", ["/upload", "ingestion"], 5, 60),
]
DEFAULT_RULE = ("default", 100, 15)


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event_id (a repeated delivery is an identical row)."""
    return log.dropDuplicates(["event_id"])


def classify(endpoint: Column, rules=QUOTA_RULES, default=DEFAULT_RULE):
    """(rule, limit, window minutes) columns of the first matching rule."""
    name = F.lit(default[0])
    limit = F.lit(default[1])
    window = F.lit(default[2])
    for rule, patterns, lim, win in reversed(rules):
        cond = F.lit(False)
        for p in patterns:
            cond = cond | endpoint.contains(p)
        name = F.when(cond, F.lit(rule)).otherwise(name)
        limit = F.when(cond, F.lit(lim)).otherwise(limit)
        window = F.when(cond, F.lit(win)).otherwise(window)
    return name, limit.cast("int"), window.cast("int")


def classify_requests(log: DataFrame) -> DataFrame:
    rule, limit, window = classify(F.col("endpoint"))
    return log.select("*", rule.alias("rule"), limit.alias("quota_limit"), window.alias("window_minutes"))


def with_client(log: DataFrame) -> DataFrame:
    """``client``: the user id as text, or the IP address for anonymous requests."""
    return log.withColumn("client", F.coalesce(F.col("user_id").cast("string"), F.col("ip_address")))


KEY = ["client", "endpoint"]


def window_starts(events: DataFrame) -> DataFrame:
    """The requests that open a window: ``(client, endpoint, cell, start_us, start_id)``.

    ``events`` are distinct requests with ``ts_us`` and ``span_us``, the window's length. A request
    opens a window if none is open, so windows depend on each other along a client's whole history.
    They are found without going through it in order:

    * time is cut in cells as long as a window, so a cell holds one start at most;
    * a request after a pause longer than a window always opens one;
    * every request points to the first one after the window that it would open. Following the
      pointers from the known starts finds as many again, and joining the pointers with themselves
      doubles their reach, so the passes grow with the logarithm of the longest run of windows.

    No task holds more of a client's requests than those of two windows.
    """
    spark = events.sparkSession
    shared_dir(spark)
    at = F.struct("ts_us", "event_id")
    e = events.select(*KEY, "event_id", "ts_us", "span_us", F.floor(F.col("ts_us") / F.col("span_us")).alias("cell"))
    by_cell = Window.partitionBy(*KEY).orderBy("cell")
    first = e.groupBy(*KEY, "cell").agg(F.min(at).alias("first"), F.max("ts_us").alias("last"))
    cells = first.select(*KEY, "cell", F.lag("last").over(by_cell).alias("before"),
                         # The first request beyond the next cell.
                         F.when(F.lead("cell").over(by_cell) > F.col("cell") + 1, F.lead("first").over(by_cell))
                          .otherwise(F.lead("first", 2).over(by_cell)).alias("beyond"))
    # A request's window ends in the next cell, so its end is sorted among that cell's requests.
    asked = e.select(*KEY, "event_id", F.col("cell").alias("own"), "ts_us", "span_us", (F.col("cell") + 1).alias("cell"),
                     (F.col("ts_us") + F.col("span_us")).alias("t"), F.lit(0).alias("kind"))
    there = e.select(*KEY, "event_id", F.lit(None).cast("long").alias("own"), "ts_us", "span_us", "cell",
                     F.col("ts_us").alias("t"), F.lit(1).alias("kind"))
    later = Window.partitionBy(*KEY, "cell").orderBy(F.desc("t"), "kind", F.desc("event_id"))
    after = F.last(F.when(F.col("kind") == 1, at), ignorenulls=True).over(later)
    earlier = F.lag("ts_us").over(Window.partitionBy(*KEY, "own").orderBy("ts_us", "event_id"))
    linked = (asked.unionByName(there).withColumn("after", after).where("kind = 0").withColumn("earlier", earlier)
              .drop("cell").withColumnRenamed("own", "cell").join(cells, [*KEY, "cell"])
              .select("event_id", F.coalesce("after", "beyond")["event_id"].alias("to"),
                      (F.col("ts_us") - F.coalesce("earlier", "before") > F.col("span_us")).alias("paused")).checkpoint())
    starts = linked.where("coalesce(paused, true)").select("event_id").checkpoint()
    jumps = linked.where("to is not null").select("event_id", "to").join(starts.withColumnRenamed("event_id", "to"), "to", "left_anti")
    while not jumps.isEmpty():
        jumps = jumps.select("event_id", "to").checkpoint()
        more = starts.join(jumps, "event_id").select(F.col("to").alias("event_id")).checkpoint()
        if more.isEmpty():
            break
        starts = starts.unionByName(more).checkpoint()
        jumps = jumps.join(jumps.select(F.col("event_id").alias("to"), F.col("to").alias("then")), "to").select("event_id", F.col("then").alias("to"))
    return e.join(starts, "event_id", "left_semi").select(*KEY, "cell", F.col("ts_us").alias("start_us"), F.col("event_id").alias("start_id"))


def decide(log: DataFrame) -> DataFrame:
    """Each distinct request with its client, rule, ``allowed`` and ``remaining``.

    Requests with neither user nor address belong to nobody and are always allowed.
    """
    events = with_client(classify_requests(distinct_events(log))).withColumn("ts_us", F.unix_micros(F.col("ts").cast("timestamp")))
    anonymous = (events.where("client is null").drop("ts_us", "window_minutes")
                 .select("*", F.lit(True).alias("allowed"), (F.col("quota_limit") - 1).cast("int").alias("remaining")))
    known = events.where("client is not null").withColumn("span_us", F.col("window_minutes").cast("long") * 60_000_000)
    starts = window_starts(known).checkpoint()
    own = known.withColumn("cell", F.floor(F.col("ts_us") / F.col("span_us"))).join(starts, [*KEY, "cell"], "left")
    # A request before its cell's start belongs to the window that began in the cell before.
    previous = starts.select(*KEY, (F.col("cell") + 1).alias("cell"), F.col("start_id").alias("previous_id"))
    opened = F.when(F.col("start_us") <= F.col("ts_us"), F.col("start_id")).otherwise(F.col("previous_id"))
    rank = F.row_number().over(Window.partitionBy("opened").orderBy("ts_us", "event_id"))
    return (own.join(previous, [*KEY, "cell"], "left").withColumn("opened", opened).withColumn("rank", rank)
            .withColumn("allowed", F.col("rank") <= F.col("quota_limit"))
            .withColumn("remaining", F.greatest(F.col("quota_limit") - F.col("rank"), F.lit(0)).cast("int"))
            .select(*anonymous.columns).unionByName(anonymous))


def audit_quota(log: DataFrame) -> DataFrame:
    """Allow or deny each distinct request: event_id, client, endpoint, allowed, remaining."""
    return decide(log).select("event_id", "client", "endpoint", "allowed", "remaining")


def quota_summary(log: DataFrame) -> DataFrame:
    """Per (client, endpoint): rule, requests, allowed, denied, first and last request time."""
    return (decide(log).groupBy("client", "endpoint")
            .agg(F.first("rule").alias("rule"), F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("allowed"), 1)).alias("allowed_count"),
                 F.count(F.when(~F.col("allowed"), 1)).alias("denied_count"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
