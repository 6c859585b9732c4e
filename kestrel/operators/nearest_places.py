"""The nearest rows on a sphere, found in cells of a grid that fit how dense each region is.

The grid has levels; each splits the cells of the one above in four.  The rows before and after a
row on a curve through the finest cells bound how far the nearest can be, and the cells around the
row at the finest level that reaches so far hold them all.  Few rows look into coarse cells, as only
those with few neighbours do, so the work grows with the rows and not with their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Cells of the finest level are 4.8 m high; distances are rounded to one metre.
LEVELS = 23


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance rounded to the nearest metre."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")


def _cell(level: Column, north: int = 0, east: int = 0) -> list[Column]:
    """Row and column of the cell that holds a place, or of one beside it; columns wrap around."""
    columns = F.pow(F.lit(2.0), level)
    at = lambda degrees: F.floor(degrees * columns / 360)
    return [at(F.col("lat") + 90) + north, F.pmod(at(F.col("lon") + 180) + east, columns.cast("long"))]


def _at_levels(frame: DataFrame, levels: list[int]) -> DataFrame:
    """A row for each of ``levels``, with the cell that holds the place there."""
    north, east = _cell(F.col("level"))
    return (frame.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
            .withColumns({"_north": north, "_east": east}))


def _size(level: Column) -> Column:
    """Height of the cells of a level, as an angle."""
    return 2 * math.pi / F.pow(F.lit(2.0), level)


def _search_level(reach: Column) -> Column:
    """The finest level whose cells around a place hold all that is within the angle ``reach``."""
    aside = lambda level: F.asin(F.sin(F.least(_size(level), F.lit(math.pi / 2))) * F.cos(F.radians("lat")))
    return F.array_max(F.filter(F.sequence(F.lit(0), F.lit(LEVELS)), lambda level: (level == 0) | (
        F.least(_size(level), aside(level)) >= reach)))


def _curve() -> Column:
    """Place on a curve that runs through all finest cells of a cell before it enters the next."""
    def spread(bits: Column) -> Column:
        for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)]:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    north, east = _cell(F.lit(LEVELS))
    return F.shiftleft(spread(north), 1).bitwiseOR(spread(east))


def _bounds(k: int, group: str):
    """Adds ``reach``, an angle within which ``k`` rows lie: the nearest of those close by in the order given.

    It is NULL where fewer rows of the group are close by.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            old, n = len(rows) - len(batch), len(rows)
            lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
            groups = rows[group].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            here = np.arange(old, n)[:, None]
            other = here + np.arange(-k, k + 1)
            inside = (other >= 0) & (other < n)
            other = np.clip(other, 0, n - 1)
            inside &= groups[other] == groups[here]
            chord = (np.sin((lat[other] - lat[here]) / 2) ** 2
                     + np.cos(lat[here]) * np.cos(lat[other]) * np.sin((lon[other] - lon[here]) / 2) ** 2)
            apart = np.where(inside, 2 * np.arcsin(np.sqrt(np.minimum(chord, 1))), np.inf)
            order = np.argsort(apart, axis=1)
            held = np.cumsum(np.take_along_axis(rows["_n"].to_numpy()[other] * inside, order, 1), axis=1)
            last = np.take_along_axis(order, np.argmax(held >= k, axis=1)[:, None], 1)
            reach = np.take_along_axis(apart, last, 1)[:, 0]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in (group, "lat", "lon", "_n")],
                                              pa.array(reach, mask=held[:, -1] < k)], [group, "lat", "lon", "_n", "reach"])
            before = rows.slice(max(n - k, 0)).to_batches()[0] if n else None

    return bound


def _reaches(places: DataFrame, k: int, group: str) -> DataFrame:
    """``places`` with ``reach``, an angle within which at least ``k`` rows of the group lie, or all there are.

    ``places`` has a row for each ``group``, ``lat`` and ``lon``, and the number of rows there, ``_n``.
    """
    place, cell = [group, "lat", "lon"], ["level", "_north", "_east"]
    bounded = (places.withColumn("_curve", _curve()).repartitionByRange(group, "_curve")
               .sortWithinPartitions(group, "_curve").drop("_curve")
               .mapInArrow(_bounds(k, group), places.withColumn("reach", F.lit(None).cast("double")).schema).checkpoint())
    # The others are few, unless groups are small: their finest cell that holds k rows bounds them.
    levels = list(range(LEVELS + 1))
    apart = _at_levels(bounded.filter("reach is null").select(*place), levels)
    full = (_at_levels(places, levels).join(apart.select(group, *cell).distinct(), [group, *cell], "left_semi")
            .groupBy(group, *cell).agg(F.sum("_n").alias("_n")).filter(F.col("_n") >= k).drop("_n"))
    own = apart.join(full, [group, *cell], "left_semi").groupBy(*place).agg(F.max("level").alias("level"))
    return (bounded.filter("reach is not null").select(*place, "reach")
            .unionByName(bounded.filter("reach is null").select(*place).join(own, place, "left").fillna(0, ["level"])
                         .select(*place, (math.sqrt(2) * _size(F.col("level"))).alias("reach"))))


def nearest(rows: DataFrame, k: int, group: str, order: list[str], value: str) -> DataFrame:
    """For each place, its ``k`` nearest rows of the same ``group``, those at the place included.

    ``rows`` has ``lat`` and ``lon`` in degrees, within their ranges and not NULL.  Returns a row per
    distinct ``group``, ``lat`` and ``lon`` with ``nearest``: structs of ``distance`` (metres), the
    ``order`` columns, by which ties go, and ``value``; all rows of the group, if there are fewer.
    """
    place = [group, "lat", "lon"]
    first = Window.partitionBy(*place).orderBy(*order)
    # Of rows at one place none but the first k can be among the nearest of any.
    kept = (rows.select(*place, *order, value).withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k)
            .groupBy(*place).agg(F.collect_list(F.struct(*order, value)).alias("_rows")).checkpoint())
    cell = ["level", "_north", "_east"]
    # One metre more allows for rounded distances.
    asked = (_reaches(kept.select(*place, F.size("_rows").cast("long").alias("_n")), k, group)
             .withColumn("reach", F.col("reach") + 1 / EARTH_RADIUS_M)
             .withColumn("level", _search_level(F.col("reach"))))
    around = F.array_distinct(F.array(*[
        F.struct(*[c.alias(name) for c, name in zip(_cell(F.col("level"), north, east), cell[1:])])
        for north in (-1, 0, 1) for east in (-1, 0, 1)]))
    asked = (asked.select(group, F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "reach", "level",
                          F.explode(around).alias("_cell"))
             .select(group, "_lat", "_lon", "reach", "level", "_cell.*").checkpoint())
    levels = [row[0] for row in asked.select("level").distinct().collect()] or [0]
    there = _at_levels(kept, levels).join(asked.select(group, *cell).distinct(), [group, *cell], "left_semi")
    apart = distance_m(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))
    found = (asked.join(there, [group, *cell])
             .select(group, "_lat", "_lon", "reach", apart.alias("distance"), "_rows")
             .filter(F.col("distance") <= F.col("reach") * EARTH_RADIUS_M)
             .select(group, "_lat", "_lon", "distance", F.explode_outer("_rows").alias("_row"))
             .select(group, "_lat", "_lon", F.struct("distance", "_row.*").alias("_row")))
    best = Window.partitionBy(group, "_lat", "_lon").orderBy("_row.distance", *[f"_row.{c}" for c in order])
    return (found.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k)
            .groupBy(group, F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))
            .agg(F.array_sort(F.collect_list("_row")).alias("nearest")))
