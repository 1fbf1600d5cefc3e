"""Tag access and road rules for the OpenStreetMap model.

Tags are kept as the array of (k, v) pairs they arrive in; a lookup takes the
first pair whose key matches exactly (keys are case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highway classes a car may use.
DRIVABLE_HIGHWAYS = [
    "motorway", "trunk", "primary", "secondary", "tertiary", "residential",
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
    "unclassified",
]
# Classes that are always rejected, whatever the allowed list says.
REJECTED_HIGHWAYS = ["footway", "cycleway", "path", "steps", "pedestrian"]

# Default speed (km/h) per highway class when maxspeed is not usable; any *_link is 40.
DEFAULT_SPEED_KMH = {
    "motorway": 100.0, "trunk": 80.0, "primary": 65.0, "secondary": 55.0,
    "tertiary": 45.0, "residential": 30.0, "unclassified": 30.0,
}
LINK_SPEED_KMH = 40.0
MPH_TO_KMH = 1.609344

# oneway values meaning "only in node order", and the one meaning "only against it".
ONEWAY_FORWARD = ["yes", "1", "true"]
ONEWAY_BACKWARD = "-1"

# Defaults of the exported road properties, for tags that are absent.
ROAD_PROPERTY_DEFAULTS = {"highway": "", "name": "Unknown Road", "maxspeed": "", "oneway": "no", "lanes": ""}

MAXSPEED_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)( km/h| mph)?$"


def tag(tags: Column, key: str) -> Column:
    """Value of the first tag with exactly this key, NULL if absent."""
    return F.get(F.filter(tags, lambda t: t["k"] == F.lit(key)), 0)["v"]


def is_drivable(highway: Column, allowed: list[str] | None = None,
                rejected: list[str] | None = None) -> Column:
    keep = highway.isin(allowed or DRIVABLE_HIGHWAYS) & ~highway.isin(rejected or REJECTED_HIGHWAYS)
    return F.coalesce(keep, F.lit(False))


def speed_kmh(maxspeed: Column, highway: Column) -> Column:
    """Drive speed: maxspeed as a number, ``N km/h`` or ``N mph``; else the class default."""
    number = F.regexp_extract(maxspeed, MAXSPEED_PATTERN, 1)
    unit = F.regexp_extract(maxspeed, MAXSPEED_PATTERN, 2)
    parsed = F.when(unit == " mph", number.cast("double") * F.lit(MPH_TO_KMH)).otherwise(number.cast("double"))
    default = F.when(highway.endswith("_link"), F.lit(LINK_SPEED_KMH))
    for cls, kmh in DEFAULT_SPEED_KMH.items():
        default = default.when(highway == cls, F.lit(kmh))
    return F.when(F.coalesce(maxspeed.rlike(MAXSPEED_PATTERN), F.lit(False)), parsed).otherwise(default)
