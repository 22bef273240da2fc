"""Daily traffic reports over web server access logs: audience, volume and response sizes.

All numbers are exact. A busy client, server or day is never gathered in one
task: clients are told apart before they are counted, and percentiles are found
in two steps that look at no more than 65,536 counts of a group each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.logs import client_of, first_field, last_field, parse_int32, request_time
from tallyline.operators.manifest import with_origin
from tallyline.session import stored

PERCENTILES = {"median_bytes": 50, "p95_bytes": 95}
# Sizes are first counted by all but their lowest 16 bits.
LOW_BITS = 16


def daily_clients(lines: DataFrame, line: str = "line") -> DataFrame:
    """``day, clients, new_clients, clients_7d, clients_28d``: distinct clients of each day with a request.

    The last two also count clients of the 6 or 27 days before. A client enters
    such a span when a day of requests begins and leaves it when the span has
    passed or its next day of requests begins, so each of its days costs three
    changes, whatever the length of the span. Running sums over the calendar
    then give the numbers of clients.
    """
    text = F.col(line)
    days = (lines.select(client_of(text).alias("client"), request_time(text).cast("date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    in_time = Window.partitionBy("client").orderBy("day")
    seen = days.select("day", F.lag("day").over(in_time).isNull().cast("int").alias("new"),
                       F.lead("day").over(in_time).alias("next"))

    def change(day: Column, clients: int, new: Column, week: int, month: int) -> Column:
        return F.struct(day.alias("day"), F.lit(clients).alias("clients"), new.alias("new_clients"),
                        F.lit(week).alias("week"), F.lit(month).alias("month"))

    changes = seen.select(F.inline(F.array(
        change(F.col("day"), 1, F.col("new"), 1, 1),
        change(F.least(F.date_add("day", 7), "next"), 0, F.lit(0), -1, 0),
        change(F.least(F.date_add("day", 28), "next"), 0, F.lit(0), 0, -1))))
    per_day = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("clients", "new_clients", "week", "month")))
    # One row per day of the calendar is left, so one task can add them up.
    so_far = Window.orderBy("day")
    return (per_day.withColumns({"clients_7d": F.sum("week").over(so_far), "clients_28d": F.sum("month").over(so_far)})
            .where(F.col("clients") > 0).select("day", "clients", "new_clients", "clients_7d", "clients_28d"))


def traffic_report(lines: DataFrame, manifest: DataFrame, line: str = "line") -> DataFrame:
    """``server, day, requests, clients, bytes, median_bytes, p95_bytes``, with subtotals.

    A null ``day`` stands for all days, a null ``server`` for all servers. A
    percentile is the smallest valid size that so many percent of the valid
    sizes do not exceed. Lines without a time and files that the manifest does
    not list are left out.
    """
    text = F.col(line)
    timed = (lines.select("file", request_time(text).cast("date").alias("day"), first_field(text).alias("client"),
                          parse_int32(last_field(text)).alias("size")).where(F.col("day").isNotNull()))
    requests = stored(with_origin(timed, manifest, "server").drop("file"), "typed-requests")
    clients = requests.cube("server", "day").agg(F.count_distinct("client").alias("clients"))
    subtotals = [[F.col(c) for c in (*kept, "size")] for kept in (("server", "day"), ("server",), ("day",), ())]
    sizes = stored(requests.groupBy("server", "day", "size").agg(F.count(F.lit(1)).alias("n"))
                   .groupingSets(subtotals, "server", "day", "size").agg(F.sum("n").alias("n")), "size-counts")
    totals = sizes.groupBy("server", "day").agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum(F.col("n") * F.col("size")), F.lit(0)).alias("bytes"))
    report = totals
    for part in (clients, _percentiles(sizes.where("size is not null"))):
        named = part.withColumnsRenamed({"server": "_server", "day": "_day"})
        same = F.col("server").eqNullSafe(F.col("_server")) & F.col("day").eqNullSafe(F.col("_day"))
        report = report.join(named, same, "left").drop("_server", "_day")
    return report.select("server", "day", "requests", "clients", "bytes",
                         *(F.col(c).cast("bigint").alias(c) for c in PERCENTILES))


def _percentiles(sizes: DataFrame) -> DataFrame:
    """``server, day`` and each of the percentiles, from the number ``n`` of requests per ``size``."""
    group = ["server", "day"]
    high = F.shiftright("size", LOW_BITS).alias("high")
    blocks = sizes.groupBy(*group, high).agg(F.sum("n").alias("n"))
    everything = Window.partitionBy(*group)
    before = F.sum("n").over(everything.orderBy("high")) - F.col("n")
    ranked = blocks.select(*group, "high", "n", before.alias("before"), F.sum("n").over(everything).alias("total"))
    # The place of each percentile among the sorted sizes, counted from 1.
    places = F.array(*(F.struct(F.lit(c).alias("name"), F.expr(f"(total * {p} + 99) div 100").alias("place"))
                       for c, p in PERCENTILES.items()))
    wanted = (ranked.select(*group, "high", "n", "before", F.inline(places))
              .where((F.col("place") > F.col("before")) & (F.col("place") <= F.col("before") + F.col("n")))
              .select(F.col("server").alias("_server"), F.col("day").alias("_day"), F.col("high").alias("_high"),
                      "before", "name", "place"))
    same = (F.col("server").eqNullSafe(F.col("_server")) & F.col("day").eqNullSafe(F.col("_day"))
            & (F.shiftright("size", LOW_BITS) == F.col("_high")))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "name").orderBy("size"))
    return (sizes.join(wanted, same).withColumn("up_to", up_to).where(F.col("up_to") >= F.col("place"))
            .groupBy(*group).agg(*(F.min(F.when(F.col("name") == c, F.col("size"))).alias(c) for c in PERCENTILES)))
