"""How many taxis are on a trip at once, and where empty ones wait.

Trips need medallion, pickup_datetime and dropoff_datetime (after the pickup), all not
null. A taxi is occupied from each pickup until that trip's dropoff, the dropoff excluded.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.places import HOUR, cell, from_micros, has_position, to_micros
from farelens.operators.shifts import merge_spans


def peak_occupancy(trips: DataFrame) -> DataFrame:
    """For each date with pickups, the largest number of taxis occupied at a pickup of that
    date (peak_taxis), and the earliest pickup with that number (peak_at).

    Every span adds a taxi at its start and takes it off at its end. These changes are
    added up for each moment; running totals within clock hours and one row per hour then
    give the number at every moment, so no task gets the whole period.
    """
    times = trips.select("medallion", to_micros("pickup_datetime").alias("span_start"), to_micros("dropoff_datetime").alias("span_end"))
    # Overlapping trips of a taxi count once: they merge within each hour, then across hours.
    by_hour = merge_spans(times.withColumn("hour", F.floor(F.col("span_start") / HOUR)), ["medallion", "hour"])
    spans = merge_spans(by_hour, ["medallion"])
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("span_start").alias("at"), F.lit(1).alias("change"), F.lit(False).alias("pickup")),
        F.struct(F.col("span_end").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("pickup")))).alias("c")).select("c.*")
    pickups = times.select(F.col("span_start").alias("at"), F.lit(0).alias("change"), F.lit(True).alias("pickup"))
    moments = changes.union(pickups).groupBy("at").agg(F.sum("change").alias("change"), F.max("pickup").alias("pickup"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("in_hour")).select(
        "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = moments.join(hours, "hour").select("at", "pickup", (F.col("before") + F.sum("change").over(so_far)).alias("n"))
    peaks = numbers.where("pickup").groupBy(F.floor(F.col("at") / (24 * HOUR)).alias("day")).agg(
        F.max(F.struct("n", (-F.col("at")).alias("minus_at"))).alias("peak"))
    found = peaks.select("peak.n", (-F.col("peak.minus_at")).alias("at"))
    return found.select(from_micros("at").cast("date").alias("pickup_date"), F.col("n").alias("peak_taxis"), from_micros("at").alias("peak_at"))


def idle_taxis(trips: DataFrame, max_wait_hours: float = 4.0) -> DataFrame:
    """For each full hour and area, how many empty taxis wait there: at_hour, lon_cell,
    lat_cell, n_taxis.

    A taxi waits at a full hour if it is not occupied then and its last dropoff was less
    than `max_wait_hours` before. It stands where that trip ended (ties: the latest pickup,
    then the smallest feed_offset); without a valid position both cells are null.

    A trip tells at which of the next few full hours its taxi may still wait, and until
    when the taxi is occupied. Both are reduced to one row per taxi and hour before a
    running maximum per taxi settles which hours count.
    """
    longest = int(max_wait_hours * HOUR)
    ends = F.col("ended_at")
    next_hour = lambda c: (-F.floor(-F.col(c) / HOUR)).cast("bigint")
    placed = has_position("dropoff_longitude", "dropoff_latitude")
    rows = trips.select("medallion", "feed_offset", to_micros("pickup_datetime").alias("started_at"), to_micros("dropoff_datetime").alias("ended_at"),
                        F.when(placed, cell("dropoff_longitude")).alias("lon_cell"), F.when(placed, cell("dropoff_latitude")).alias("lat_cell"))
    last = F.struct(ends.alias("ended_at"), F.col("started_at"), (-F.col("feed_offset")).alias("minus_offset"), "lon_cell", "lat_cell")
    entry = lambda hour, until, last: F.struct(hour.alias("hour"), until.alias("occupied_until"), last.alias("last"))
    nothing = F.when(F.lit(False), last)
    waits = F.filter(F.sequence(next_hour("ended_at"), next_hour("ended_at") + (math.ceil(max_wait_hours) - 1)), lambda h: h * HOUR - ends < longest)
    entries = F.concat(F.array(entry(next_hour("started_at"), ends, nothing)),
                       F.transform(waits, lambda h: entry(h, F.lit(None).cast("bigint"), last)))
    hours = rows.select("medallion", F.explode(entries).alias("e")).groupBy("medallion", "e.hour").agg(
        F.max("e.occupied_until").alias("occupied_until"), F.max("e.last").alias("last"))
    so_far = Window.partitionBy("medallion").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = hours.withColumn("until", F.max("occupied_until").over(so_far)).where(F.col("last").isNotNull() & (F.col("until") <= F.col("hour") * HOUR))
    counts = waiting.groupBy("hour", "last.lon_cell", "last.lat_cell").agg(F.count(F.lit(1)).alias("n_taxis"))
    return counts.select(from_micros(f"(hour * {HOUR})").alias("at_hour"), "lon_cell", "lat_cell", "n_taxis")
