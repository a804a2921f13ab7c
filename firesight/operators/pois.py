"""Points of interest: essential services picked out of raw map elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import title_case

# State box the services are collected from: south, west, north, east.
STATE_BOX = (32.5, -124.5, 42.1, -114.1)

# Tag values (matched as case-sensitive substrings) that make an element an
# essential service, per tag key, with the element kinds each key applies to.
AMENITY_VALUES = ("hospital", "clinic", "doctors", "school", "college", "university",
                  "fire_station", "police", "pharmacy")
EMERGENCY_VALUES = ("hospital", "ambulance_station", "fire_station")
BUILDING_VALUES = ("hospital", "school", "university", "college", "clinic", "fire_station")
ALL_KINDS = ("node", "way", "relation")
POINT_AND_WAY = ("node", "way")


def _contains_any(v: Column, values) -> Column:
    out = F.lit(False)
    for val in values:
        out = out | F.coalesce(F.instr(v, val) > 0, F.lit(False))
    return out


def element_position(elements: DataFrame) -> DataFrame:
    """(lat, lon) of each element: its own for a node, its centre otherwise."""
    is_node = F.col("type") == "node"
    return elements.withColumns({
        "pos_lat": F.when(is_node, F.col("lat")).otherwise(F.col("center.lat")),
        "pos_lon": F.when(is_node, F.col("lon")).otherwise(F.col("center.lon")),
    })


def select_essential(elements: DataFrame, box: tuple[float, float, float, float] = STATE_BOX) -> DataFrame:
    """Essential-service elements inside the box, one row per (type, id).

    Repeated copies of an element are identical rows, so one row per key is
    kept with a plain ``dropDuplicates`` on the key, which Spark runs as a
    partial (map-side) then final aggregation.
    """
    south, west, north, east = box
    t = F.col("type")
    tags = F.col("tags")
    ok_tags = (_contains_any(tags["amenity"], AMENITY_VALUES)
               | (t.isin(*POINT_AND_WAY) & _contains_any(tags["emergency"], EMERGENCY_VALUES))
               | (t.isin(*POINT_AND_WAY) & _contains_any(tags["building"], BUILDING_VALUES)))
    e = element_position(elements)
    e = e.filter(F.col("pos_lat").isNotNull() & F.col("pos_lon").isNotNull()
                 & F.col("pos_lat").between(south, north) & F.col("pos_lon").between(west, east)
                 & ok_tags)
    return e.dropDuplicates(["type", "id"])


def normalize_pois(selected: DataFrame) -> DataFrame:
    """Flat POIs: id text, position, readable type and name."""
    tags = F.col("tags")
    raw_type = F.coalesce(tags["amenity"], tags["building"], tags["emergency"])
    readable = title_case(F.regexp_replace(raw_type, "_", " "))
    return selected.select(
        F.col("type").alias("element_type"),
        F.col("id").cast("string").alias("id"),
        F.col("pos_lat").alias("lat"), F.col("pos_lon").alias("lon"),
        F.coalesce(readable, F.lit("Unknown")).alias("type"),
        F.coalesce(tags["name"], F.lit("Unknown")).alias("name"))


def essential_pois(elements: DataFrame) -> DataFrame:
    return normalize_pois(select_essential(elements))


def write_pois(pois: DataFrame, path: str) -> DataFrame:
    """Replace the POI CSV at ``path`` with a new version (header
    id,lat,lon,type,name; quotes doubled inside quoted fields); returns the
    rows written."""
    from ..sources.versions import write_version
    out = pois.select("id", "lat", "lon", "type", "name")
    write_version(out.write.option("header", True).option("quote", '"').option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("encoding", "UTF-8"), path, fmt="csv")
    return out


POI_SCHEMA = "id string, lat double, lon double, type string, name string"


def read_pois(spark, path) -> DataFrame:
    """POI CSV with a fixed schema; rows without both coordinates dropped.
    ``path`` may be a folder (its newest version when versioned) or a list."""
    from ..sources.versions import current_version
    if isinstance(path, str):
        path = current_version(spark, path) or path
    else:
        path = [current_version(spark, p) or p for p in path]
    df = (spark.read.schema(POI_SCHEMA).option("header", True).option("quote", '"')
          .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
