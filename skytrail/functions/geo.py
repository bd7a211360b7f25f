"""Distances and longitudes on a spherical earth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Metres between two positions in degrees, along the great circle."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def wrapped_longitude(longitude: Column) -> Column:
    """At least -180 and below 180, for longitudes at most one turn beyond; others stay exactly as they are."""
    return F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)


def outline(times: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray, error_m: float) -> list[int]:
    """Places in a track, ordered by time, of the points that describe it to within ``error_m`` metres."""
    radians = np.radians(latitudes)

    def fits(start: int, end: int) -> bool:
        """Whether all points between two lie near an even move from one to the other."""
        if end - start < 2:
            return True
        inner = slice(start + 1, end)
        share = (times[inner] - times[start]) / (times[end] - times[start])
        way = (longitudes[end] - longitudes[start] + 180) % 360 - 180
        latitude = radians[start] + share * (radians[end] - radians[start])
        aside = np.radians(longitudes[start] + share * way - longitudes[inner])
        half = np.sin((latitude - radians[inner]) / 2) ** 2 + np.cos(latitude) * np.cos(radians[inner]) * np.sin(aside / 2) ** 2
        return bool(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1))).max() <= error_m)

    last = len(times) - 1
    path = [0]
    point = 0
    with np.errstate(invalid="ignore"):  # infinite positions are never near
        while point < last:
            # Twice as far each time until it no longer fits, then halve the rest.
            good, step = point + 1, 2
            while point + step <= last and fits(point, point + step):
                good, step = point + step, step * 2
            bad = min(point + step, last + 1)
            while bad - good > 1:
                middle = (good + bad) // 2
                good, bad = (middle, bad) if fits(point, middle) else (good, middle)
            point = good
            path.append(point)
            # A longer move can fit where a shorter one did not.
            while len(path) > 2 and fits(path[-3], path[-1]):
                del path[-2]
    return path
