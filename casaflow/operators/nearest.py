"""Exact nearest neighbours on a sphere.

Places are points on the unit sphere in space, so neither the date line nor the poles need care. Cubes hold
them, halved in side from level to level; each level's counts are known. The smallest cube around a place that
holds enough others bounds how far its neighbours can be, and only cubes within that distance are searched.
Crowded ones are entered step by step: the counts of their smaller cubes tighten the bound first, so no place is
compared with all places of a crowded cube. Offers at one place are searched for once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.session import work_dir

EARTH_RADIUS = 6371000.0
#: Cubes of the last level have sides of about 1.5 metres.
LEVELS = 23
#: Distances equal to the metre are ties, so places this much beyond the bound still count.
ROUNDING = 1.01 / EARTH_RADIUS
#: Spreads the members of large cubes over this many keys where the cube's count is joined to them.
SALTS, LARGEST_SALTED_LEVEL = 32, 12
CUBE = ["group", "level", "cx", "cy", "cz"]


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees, in whole metres."""
    la, lb = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((lb - la) / 2), 2) + F.cos(la) * F.cos(lb) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("bigint")


def _places(points: DataFrame, group: str, k: int, carry: list[str]) -> DataFrame:
    """Distinct places of each group with the smallest ids there, at most k + 1, which is all that can matter."""
    by_id = Window.partitionBy(group, "latitude", "longitude").orderBy("id")
    first = points.withColumn("_nth", F.row_number().over(by_id)).where(F.col("_nth") <= k + 1)
    places = first.groupBy(F.col(group).alias("group"), "latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct("id", *carry))).alias("offers"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = places.withColumns({"place": F.monotonically_increasing_id(), "n": F.size("offers").cast("bigint"), "x": F.cos(lat) * F.cos(lon),
                                 "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    last = (1 << LEVELS) - 1
    return places.withColumns({f"c{a}": F.least(F.floor((F.col(a) + 1) * (1 << (LEVELS - 1))), F.lit(last)).cast("int") for a in "xyz"})


def _bounds(cubes: DataFrame) -> DataFrame:
    """Add ``near`` and ``far``, the least and the greatest distance from the place to anywhere in the cube."""
    # First the offsets of the place from the cube's centre, as columns of their own: all sums below use them.
    half = F.expr("1.0D / shiftleft(1, level)")
    off = {f"o{a}": F.abs(F.col(a) + 1 - (2 * F.col(f"c{a}") + 1) * F.col("half")) for a in "xyz"}
    near, far = F.lit(0.0), F.lit(0.0)
    for o in off:
        outside, across = F.greatest(F.col(o) - F.col("half"), F.lit(0.0)), F.col(o) + F.col("half")
        near, far = near + outside * outside, far + across * across
    return cubes.withColumn("half", half).withColumns(off).withColumns({"near": F.sqrt(near), "far": F.sqrt(far)}).drop("half", *off)


def _within_reach(cubes: DataFrame, k: int) -> DataFrame:
    """Drop cubes beyond the distance within which, going by the counts, k others are certain to lie.

    ``open`` says whether one of the place's remaining cubes is crowded.
    """
    so_far = Window.partitionBy("place").orderBy("far").rowsBetween(Window.unboundedPreceding, 0)
    enough = _bounds(cubes).withColumn("enough", F.when(F.sum("n").over(so_far) > k, F.col("far")))
    place = Window.partitionBy("place")
    near = enough.withColumn("reach", F.coalesce(F.min("enough").over(place), F.lit(3.0))).where(F.col("near") <= F.col("reach") + ROUNDING)
    crowded = (F.col("n") > k) & (F.col("level") < LEVELS)
    return near.select(*cubes.columns, crowded.alias("crowded")).withColumn("open", F.max("crowded").over(place))


def _move(cubes: DataFrame, steps: range) -> DataFrame:
    """One row for each cube that lies the given steps away along every axis."""
    n = len(steps)
    moved = cubes.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(n ** 3 - 1))))
    return moved.withColumns({c: (F.col(c) + F.floor(F.col("_step") / n ** i) % n + steps[0]).cast("int")
                              for i, c in enumerate(("cx", "cy", "cz"))}).drop("_step")


def nearest_points(points: DataFrame, group: str, k: int, carry: list[str] | None = None) -> DataFrame:
    """The k nearest other points of the same group for every point, exactly.

    ``points`` needs id, latitude and longitude in degrees, and the column ``group``; rows with a null among
    them are left out, and ids are distinct. The result has id, ``group`` and ``nearest``, an array of structs
    with metres, id and the columns ``carry`` of the neighbour, nearest first. Distances count in whole metres;
    ties go to the smaller id. A group with too few points gives shorter arrays.
    """
    work_dir(points.sparkSession)
    carry = list(carry or [])
    points = points.dropna(subset=["id", "latitude", "longitude", group])
    places = _places(points, group, k, carry).checkpoint()
    levels = places.select("place", "group", "n", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"), "cx", "cy", "cz")
    members = levels.withColumns({c: F.expr(f"shiftright({c}, {LEVELS} - level)") for c in ("cx", "cy", "cz")})
    counts = members.groupBy(*CUBE).agg(F.sum("n").alias("n")).checkpoint()

    # The smallest cube around each place with more than k offers. Large cubes have many members.
    salts = F.when(F.col("level") <= LARGEST_SALTED_LEVEL, F.lit(SALTS)).otherwise(1)
    ample = counts.where(F.col("n") > k).select(*CUBE, F.explode(F.sequence(F.lit(0), salts - 1)).alias("salt"))
    own = (members.drop("n").withColumn("salt", F.pmod(F.col("place"), salts).cast("int")).join(ample, [*CUBE, "salt"])
           .groupBy("place").agg(F.max("level").alias("level")))
    at = places.select("place", "group", "x", "y", "z", "cx", "cy", "cz").join(own, "place", "left").fillna(0, ["level"])
    at = at.withColumns({c: F.expr(f"shiftright({c}, {LEVELS} - level)") for c in ("cx", "cy", "cz")})
    # Nothing beyond the far corner of the own cube can matter, so two cubes to each side are enough.
    around = _bounds(_move(_bounds(at).withColumnRenamed("far", "corner"), range(-2, 3)))
    searched = around.where(F.col("near") <= F.col("corner") + ROUNDING).drop("near", "far", "corner").join(counts, CUBE)
    found = None
    while True:
        reached = _within_reach(searched, k).checkpoint()
        done = reached.where(~F.col("open")).select("place", *CUBE)
        found = done if found is None else found.union(done)
        left = reached.where("open").drop("open")
        if left.isEmpty():
            break
        halves = left.where("crowded").withColumns({"level": F.col("level") + 1, **{c: F.col(c) * 2 for c in ("cx", "cy", "cz")}})
        searched = left.where("NOT crowded").unionByName(_move(halves.drop("n"), range(2)).join(counts, CUBE)).drop("crowded")

    found = found.join(members.select(*CUBE, F.col("place").alias("other")), CUBE).select("place", "other")
    here = places.select("place", "latitude", "longitude")
    there = places.select(F.col("place").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "offers")
    measured = found.join(here, "place").join(there, "other").select(
        "place", metres_between(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("metres"), F.explode("offers").alias("offer"))
    ranked = measured.withColumn("_nth", F.row_number().over(Window.partitionBy("place").orderBy("metres", "offer.id"))).where(F.col("_nth") <= k + 1)
    best = ranked.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("metres", "offer.*"))).alias("nearest"))
    answers = places.select("place", F.col("group").alias(group), "latitude", "longitude").join(best, "place").drop("place")
    others = F.slice(F.filter("nearest", lambda o: o["id"] != F.col("id")), 1, k)
    return points.select("id", group, "latitude", "longitude").join(answers, [group, "latitude", "longitude"]).select("id", group, others.alias("nearest"))
