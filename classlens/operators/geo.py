"""Usage tiers, coordinates and the school map.

Coordinates come from a location table keyed by exact school name, joined as
a size-checked broadcast. Tiering takes per-school usage rows, which the
school dimension bounds; the mean is a window over those rows, so the session
log is read once and never re-aggregated for the mean.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions.lookups import HIGH_CUTOFF, MEDIUM_CUTOFF, TIER_STYLE, ZONES
from classlens.functions.mapping import lookup
from classlens.session import checkpointed

#: Radius of the sphere on which distances are measured.
EARTH_KM = 6371.0


def tier_of(usage: Column, mean: Column, high: float = HIGH_CUTOFF, medium: float = MEDIUM_CUTOFF) -> Column:
    """'high' above high x mean, else 'medium' above medium x mean, else 'low' (strict cut-offs)."""
    return (
        F.when(usage > F.lit(high) * mean, "high").when(usage > F.lit(medium) * mean, "medium").otherwise("low")
    )


def usage_tiers(usage: DataFrame, high: float = HIGH_CUTOFF, medium: float = MEDIUM_CUTOFF) -> DataFrame:
    """Adds mean_usage (over all rows) and each row's tier against it."""
    out = usage.withColumn("mean_usage", F.avg("total_usage").over(Window.partitionBy()))
    return out.withColumn("tier", tier_of(F.col("total_usage"), F.col("mean_usage"), high, medium))


def usable_locations(locations: DataFrame) -> DataFrame:
    """Location rows whose coordinates are both present and non-zero (zero marks a failed lookup)."""
    ok = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0)
        & (F.col("longitude") != 0)
    )
    return locations.where(ok).select("school_name", "latitude", "longitude")


def locate_schools(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds latitude and longitude by exact school name; rows without a usable location drop."""
    return rows.join(usable_locations(locations), "school_name", "inner")


def usage_map_points(usage: DataFrame, locations: DataFrame) -> DataFrame:
    """The map table: tiers against the mean of all rows, then coordinates, colour and radius.

    The mean is taken before locating, so rows without a location still count in it.
    """
    tiered = usage_tiers(usage)
    located = locate_schools(tiered, locations)
    color = F.when(F.col("tier") == "high", TIER_STYLE["high"][0]).when(
        F.col("tier") == "medium", TIER_STYLE["medium"][0]
    ).otherwise(TIER_STYLE["low"][0])
    radius = F.when(F.col("tier") == "high", TIER_STYLE["high"][1]).when(
        F.col("tier") == "medium", TIER_STYLE["medium"][1]
    ).otherwise(TIER_STYLE["low"][1])
    return located.select(
        "school_name",
        "school_code",
        "postal_code",
        "total_usage",
        "unique_users",
        "mean_usage",
        "tier",
        "latitude",
        "longitude",
        color.alias("color"),
        radius.cast("int").alias("radius"),
    ).orderBy(F.col("total_usage").desc(), *[F.col(c).asc_nulls_last() for c in ("school_name", "school_code", "postal_code")])


def zone_tiers(usage: DataFrame, high: float = HIGH_CUTOFF, medium: float = MEDIUM_CUTOFF) -> DataFrame:
    """Tiers for per-school rows of several zones, each against its own zone's mean."""
    out = usage.withColumn("mean_usage", F.avg("total_usage").over(Window.partitionBy("zone_code")))
    return out.withColumn("tier", tier_of(F.col("total_usage"), F.col("mean_usage"), high, medium))


def within_radius(places: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Pairs (``key``, ``near``) of places at most ``radius_km`` apart along the Earth's surface, each place with itself too.

    Space is cut into cubes a little wider than the radius, so only places of
    the same or of touching cubes are compared. Cubes have no seams at the
    poles or the date line, which a grid of degrees has.
    """
    chord = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))
    width = F.lit(max(chord, 1e-6) * (1 + 1e-9))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = places.select(F.col(key), lat.alias("lat"), lon.alias("lon"), *[F.floor(EARTH_KM * v / width).alias(a) for a, v in axes.items()])
    around = cells.select(F.col(key).alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    share = half("lat", "near_lat") + F.cos("lat") * F.cos("near_lat") * half("lon", "near_lon")
    apart = 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    return cells.join(around, list(axes)).where(apart <= radius_km).select(key, "near")


def low_usage_areas(usage: DataFrame, places: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Each placed school with the mean usage of all schools around it, itself included, and that mean's tier.

    ``usage`` holds total_usage per school_code; ``places`` is the school
    reference, of which rows without coordinates drop. The tier compares the
    area with the mean over all placed schools, as the map's tiers do.
    """
    placed = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    used = placed.join(usage, "school_code", "left").withColumn("total_usage", F.coalesce("total_usage", F.lit(0).cast("bigint")))
    used = checkpointed(used.select("school_code", "school_name", "latitude", "longitude", "total_usage"))
    near = within_radius(used, "school_code", radius_km).join(used.select(F.col("school_code").alias("near"), "total_usage"), "near")
    areas = near.groupBy("school_code").agg(F.count(F.lit(1)).alias("area_schools"), F.avg("total_usage").alias("area_usage"))
    mean = F.lit(used.agg(F.avg("total_usage")).first()[0]).cast("double")
    return used.join(areas, "school_code").select(*used.columns, "area_schools", "area_usage", tier_of(F.col("area_usage"), mean).alias("tier"))


def label_zones(df: DataFrame, zones: dict[str, str] = ZONES) -> DataFrame:
    """Adds zone_name from zone_code by exact match; unknown, padded or null codes give null."""
    return df.withColumn("zone_name", lookup(F.col("zone_code"), zones))


def school_reference(schools: DataFrame, locations: DataFrame) -> DataFrame:
    """Each school with the coordinates of its exact name; null coordinates when none are usable."""
    coords = usable_locations(locations)
    return schools.select("school_code", "school_name", "zone_code").join(coords, "school_name", "left").select(
        "school_code", "school_name", "zone_code", "latitude", "longitude"
    )


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when a value of ``key`` appears twice in ``df`` (one small aggregation job)."""
    dupes = df.groupBy(key).count().where(F.col("count") > 1).select(key).limit(5).collect()
    if dupes:
        raise ValueError(f"{what}: repeated {key}: {', '.join(repr(r[0]) for r in dupes)}")
