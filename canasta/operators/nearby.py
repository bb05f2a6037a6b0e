"""Delivery fees of an address against those of addresses nearby.

Addresses are points in space: on a sphere, two of them lie within a distance exactly
when the straight line between them is short enough. Space is cut into cubes as wide as
that line, so neighbours stand in the same or in touching cubes, also where the degrees
of longitude wrap around or narrow towards the poles.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.functions.numeric import exact_mean
from canasta.operators.cells import usable_cells

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 2.0


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def positions(addresses: DataFrame) -> DataFrame:
    """(address_id, lat, lng) of the addresses with one valid position; ids with two different ones are left out."""
    valid = addresses.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
    return (
        valid.groupBy(F.col("id").alias("address_id"))
        .agg(F.min("lat").alias("lat"), F.max("lat").alias("_lat"), F.min("lng").alias("lng"), F.max("lng").alias("_lng"))
        .where("lat = _lat and lng = _lng")
        .select("address_id", "lat", "lng")
    )


def neighbour_pairs(points: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """(lat, lng, near_lat, near_lng) for all distinct positions of ``points`` at most ``km`` apart, each with itself too."""
    # A little wider than the line, so that rounding can't put neighbours two cubes apart.
    width = 2 * EARTH_RADIUS_KM * sin(km / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9)
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    placed = points.select("lat", "lng").distinct().select("lat", "lng", *[F.floor(v * EARTH_RADIUS_KM / width).alias(k) for k, v in axes.items()])
    around = placed.select(F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    near = distance_km(F.col("lat"), F.col("lng"), F.col("near_lat"), F.col("near_lng")) <= km
    return placed.join(around, [*axes]).where(near).select("lat", "lng", "near_lat", "near_lng")


def fee_vs_neighbours(obs: DataFrame, platforms: DataFrame, addresses: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Per platform and address, the mean fee against the mean of the addresses at most ``km`` away.

    Fees are summed by position before positions meet, so many addresses in one building cost one pair, not one each.
    """
    fees = usable_cells(obs, platforms).groupBy("platform", "address_id").agg(exact_mean("delivery_fee").alias("fee")).where("fee is not null")
    placed = fees.join(dimension(positions(addresses), bound=addresses), "address_id")
    spots = placed.groupBy("platform", "lat", "lng").agg(F.count("*").alias("n"), F.sum("fee").alias("total"))
    pairs = neighbour_pairs(positions(addresses), km)
    around = (
        spots.select("platform", F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), "n", "total")
        .join(pairs, ["near_lat", "near_lng"])
        .groupBy("platform", "lat", "lng").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    others = F.col("n") - 1
    mean = (F.col("total") - F.col("fee")) / others
    return placed.join(around, ["platform", "lat", "lng"]).where(others > 0).select(
        "platform", "address_id", others.alias("neighbours"), "fee", mean.alias("neighbour_fee"), (F.col("fee") - mean).alias("fee_excess")
    )


FEE_VS_NEIGHBOURS_SQL = f"""
WITH {duck.CELL_ROWS},
fees AS (SELECT platform, address_id, {duck.exact_mean('delivery_fee')} AS fee FROM usable GROUP BY ALL HAVING fee IS NOT NULL),
spots AS (SELECT id AS address_id, min(lat) AS lat, min(lng) AS lng FROM addresses
          WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
          GROUP BY id HAVING min(lat) = max(lat) AND min(lng) = max(lng)),
placed AS (SELECT * FROM fees JOIN spots USING (address_id))
SELECT a.platform, a.address_id, count(*) AS neighbours, any_value(a.fee) AS fee, avg(b.fee) AS neighbour_fee, any_value(a.fee) - avg(b.fee) AS fee_excess
FROM placed a JOIN placed b ON a.platform = b.platform AND a.address_id <> b.address_id
 AND 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= {NEIGHBOUR_KM}
GROUP BY a.platform, a.address_id
"""
