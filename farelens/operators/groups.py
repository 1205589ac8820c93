"""Taxis that belong together, and busy areas that touch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.components import connected_components
from farelens.streaming.workspace import checkpointed


def similar_sets(members: DataFrame, min_similarity: float = 0.5, min_shared: int = 2) -> DataFrame:
    """All pairs of sets that share at least `min_shared` items and `min_similarity` of the
    items of both: (set_a, set_b, n_shared, similarity), set_a below set_b.

    `members` has distinct rows (set, item). Each set's items are ranked from rare to
    common. Two similar sets must share one of their rarest few, so only those are
    compared; an item that is in very many sets is never among them, unless all are.
    """
    items = members.groupBy("item").agg(F.count(F.lit(1)).alias("n_sets"))
    rarest = Window.partitionBy("set").orderBy("n_sets", "item")
    ranked = checkpointed(members.join(items, "item").withColumn("rank", F.row_number().over(rarest)))
    sizes = ranked.groupBy("set").agg(F.max("rank").alias("size"))
    # Whatever the other set is, so many items of this one are shared. The margin keeps exact shares.
    least = F.greatest(F.lit(min_shared), F.ceil(F.col("size") * min_similarity - 1e-9))
    few = ranked.join(sizes, "set").where(F.col("rank") <= F.col("size") - least + 1).select("set", "item", "size")
    a, b = (few.select(F.col("set").alias(f"set_{x}"), "item", F.col("size").alias(f"size_{x}")) for x in "ab")
    near = a.join(b, "item").where(
        (F.col("set_a") < F.col("set_b")) & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * min_similarity - 1e-9)
    ).drop("item").distinct()
    own = members.select(F.col("set").alias("set_a"), "item")
    other = members.select(F.col("set").alias("set_b"), "item")
    shared = near.join(own, "set_a").join(other, ["set_b", "item"]).groupBy("set_a", "set_b", "size_a", "size_b").agg(
        F.count(F.lit(1)).alias("n_shared"))
    similarity = F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))
    return shared.select("set_a", "set_b", "n_shared", similarity.alias("similarity")).where(
        (F.col("n_shared") >= min_shared) & (F.col("similarity") >= min_similarity))


def taxi_networks(trips: DataFrame, min_share: float = 0.25) -> DataFrame:
    """For each taxi with trips, the taxis it is linked to by regular drivers: medallion,
    network (its smallest medallion), n_taxis and n_drivers.

    A driver is regular on a taxi with at least `min_share` of its trips. Taxis with a
    common regular driver are linked, directly or over other taxis.
    """
    pairs = trips.groupBy("medallion", "hack_license").agg(F.count(F.lit(1)).alias("n"))
    taxis = pairs.groupBy("medallion").agg(F.sum("n").alias("n_trips"))
    regular = checkpointed(pairs.join(taxis, "medallion").where(F.col("n") >= F.col("n_trips") * min_share).select("medallion", "hack_license"))
    # A driver's taxis all hang on the smallest of them, so no driver gives all pairs.
    firsts = regular.groupBy("hack_license").agg(F.min("medallion").alias("b"))
    found = connected_components(regular.join(firsts, "hack_license").select(F.col("medallion").alias("a"), "b"))
    networks = taxis.join(found, taxis["medallion"] == found["node"], "left").select(
        "medallion", F.coalesce("component", "medallion").alias("network"))
    sizes = networks.groupBy("network").agg(F.count(F.lit(1)).alias("n_taxis"))
    drivers = regular.join(networks, "medallion").select("network", "hack_license").distinct().groupBy("network").agg(
        F.count(F.lit(1)).alias("n_drivers"))
    return networks.join(sizes, "network").join(drivers, "network", "left").select(
        "medallion", "network", "n_taxis", F.coalesce("n_drivers", F.lit(0)).alias("n_drivers"))


def hotspots(points: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Connected busy cells: the name of each hotspot's busiest cell (lon_cell, lat_cell),
    n_cells, n_trips and its points' mean_longitude and mean_latitude.

    `points` has lon_cell, lat_cell, longitude and latitude. Cells are busy if they have at
    least T points, where T is the largest number for which busy cells hold at least
    `min_share` of all points. Cells that touch at a side or corner are connected.
    """
    cells = checkpointed(points.groupBy("lon_cell", "lat_cell").agg(
        F.count(F.lit(1)).alias("n"), F.sum("longitude").alias("lon"), F.sum("latitude").alias("lat")))
    # One row per number of points that a cell can have: at most about the root of twice all points.
    sizes = cells.groupBy("n").agg(F.sum("n").alias("held"))
    fuller = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select("n", F.sum("held").over(fuller).alias("held_above"), F.sum("held").over(Window.partitionBy()).alias("all"))
    least = sizes.where(F.col("held_above") >= F.col("all") * min_share).agg(F.max("n"))
    number = lambda lon, lat: (lon.cast("bigint") * (1 << 20) + lat).alias("cell")
    busy = cells.where(F.col("n") >= least.scalar()).select("*", number(F.col("lon_cell"), F.col("lat_cell")))
    # Half of the neighbours: each link is found from one of its cells.
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((1, -1), (1, 0), (1, 1), (0, 1))])
    beside = busy.select(F.col("cell").alias("a"), "lon_cell", "lat_cell", F.explode(steps).alias("step")).select(
        "a", number(F.col("lon_cell") + F.col("step.x"), F.col("lat_cell") + F.col("step.y")).alias("b"))
    found = connected_components(beside.join(busy.select(F.col("cell").alias("b")), "b", "left_semi"))
    grouped = busy.join(found, busy["cell"] == found["node"], "left").groupBy(F.coalesce("component", "cell").alias("spot"))
    busiest = F.min(F.struct((-F.col("n")).alias("minus_n"), "lon_cell", "lat_cell"))
    return grouped.agg(
        busiest.alias("top"), F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_trips"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"),
    ).select("top.lon_cell", "top.lat_cell", "n_cells", "n_trips", (F.col("lon") / F.col("n_trips")).alias("mean_longitude"),
             (F.col("lat") / F.col("n_trips")).alias("mean_latitude"))
