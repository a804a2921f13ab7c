"""Asset preparation and asset reports.

Assets are building footprints that contain an essential point of interest,
one row per (footprint, POI), tagged with the resolution-7 hexagonal cell of
the footprint's centroid and stored partitioned by that cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..functions import geometry as G
from ..functions.text import title_case
from .spatial import BOX, estimated_bytes, grid_pairs

ASSET_RES = 7
OVERVIEW_RES = 4

# Service categories in match order: (name, title-cased keywords, RGBA colour).
CATEGORIES = (
    ("Medical", ("Hospital", "Clinic", "Doctors", "Pharmacy", "Ambulance Station", "Nursing Home",
                 "Dentist", "Veterinary"), (220, 20, 60, 200)),
    ("Education", ("School", "College", "University", "Kindergarten", "Day Care", "Childcare"),
     (255, 215, 0, 200)),
    ("Emergency", ("Fire Station", "Police", "Emergency Response"), (255, 140, 0, 200)),
)
OTHER_CATEGORY = ("Civic/Other", (112, 128, 144, 200))
AT_RISK_COLOR = (255, 255, 0, 255)


def contained_pois(footprints: DataFrame, pois: DataFrame, carry: tuple[str, ...] = (), **join_opts) -> DataFrame:
    """One row per (footprint, POI) with the POI strictly inside the shape, and the
    footprint's shape, box and ``carry`` columns.

    ``footprints``: line_id, shape and box; ``pois``: element_type, id, lat, lon, type,
    name.  The smaller side, by the optimizer's estimate, is sent to the other: there are
    far fewer POIs than buildings, so buildings stay where they are.
    """
    fp = footprints.select("line_id", "shape", *carry, *BOX)
    pt = pois.select(F.col("element_type"), F.col("id").cast("long").alias("element_id"),
                     F.col("lat").alias("poi_y"), F.col("lon").alias("poi_x"),
                     F.col("type").alias("building_type"), F.col("name").alias("building_name"),
                     F.col("lon").alias("xmin"), F.col("lat").alias("ymin"),
                     F.col("lon").alias("xmax"), F.col("lat").alias("ymax"))
    if estimated_bytes(footprints) < estimated_bytes(pois):
        pairs = grid_pairs(pt, fp, probe_key=["element_type", "element_id"], levels=[0], **join_opts)
        side = "b_"
    else:
        pairs, side = grid_pairs(fp, pt, probe_key=["line_id"], **join_opts), "p_"
    hit = G.shape_contains_point(G.shape_polygon_edges(F.col("shape")), F.col("poi_x"), F.col("poi_y"))
    return pairs.filter(hit).select("line_id", "element_type", "element_id", "building_type", "building_name",
                                    *carry, "shape", *[F.col(side + c).alias(c) for c in BOX])


def label_buildings(footprints: DataFrame, pois: DataFrame, **join_opts) -> DataFrame:
    """The labels of :func:`contained_pois`, without shapes."""
    return contained_pois(footprints, pois, **join_opts).drop("shape", *BOX)


def with_centroid_cell(shapes: DataFrame, res: int = ASSET_RES, out: str = "h3_res7") -> DataFrame:
    """Adds centroid_x, centroid_y and the cell of the centroid."""
    d = shapes.withColumn("__centroid", G.shape_centroid(F.col("shape")))
    d = d.withColumns({"centroid_x": F.col("__centroid.x"), "centroid_y": F.col("__centroid.y")}).drop("__centroid")
    return C.with_cell(d, "centroid_y", "centroid_x", res, out)


def build_assets(footprints: DataFrame, pois: DataFrame, **join_opts) -> DataFrame:
    """Assets: labelled footprints with shape, box, WKT and centroid cell.

    Footprints carry the ``multi`` flag so the stored WKT keeps the
    geometry type it was delivered as.
    """
    assets = with_centroid_cell(contained_pois(footprints, pois, ("multi",), **join_opts))
    assets = assets.withColumn("wkt", G.shape_wkt(F.col("shape"), F.col("multi")))
    return assets.filter(F.col("h3_res7").isNotNull())


ASSET_COLUMNS = ["line_id", "element_type", "element_id", "building_type", "building_name",
                 "shape", "xmin", "ymin", "xmax", "ymax", "h3_res7"]


def write_assets(assets: DataFrame, path: str) -> DataFrame:
    """Replace the asset table (a new version), one folder per cell.

    Rows are first clustered by cell, so each task writes few cell folders; a cell
    with very many assets is split over several tasks.
    """
    from ..sources.versions import write_version
    target = write_version(assets.hint("rebalance", F.col("h3_res7")).write.partitionBy("h3_res7"), path)
    return assets.sparkSession.read.schema(assets.schema).parquet(target)


def categorize(assets: DataFrame) -> DataFrame:
    """Adds ``category`` and its map ``color`` from the building type."""
    t = F.coalesce(title_case(F.col("building_type")), F.lit("None"))
    cat = None
    col = None
    for name, words, rgba in CATEGORIES:
        cond = F.lit(False)
        for w in words:
            cond = cond | (F.instr(t, w) > 0)
        cat = F.when(cond, F.lit(name)) if cat is None else cat.when(cond, F.lit(name))
        arr = F.array(*[F.lit(v) for v in rgba])
        col = F.when(cond, arr) if col is None else col.when(cond, arr)
    cat = cat.otherwise(F.lit(OTHER_CATEGORY[0]))
    col = col.otherwise(F.array(*[F.lit(v) for v in OTHER_CATEGORY[1]]))
    return assets.withColumns({"category": cat, "color": col})


def category_counts(categorized: DataFrame) -> DataFrame:
    return categorized.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def density_rollup(assets: DataFrame, res: int = OVERVIEW_RES) -> DataFrame:
    """Asset rows per coarse parent cell; invalid fine cells are skipped.
    Only the cell column is read, and counting is a partial aggregation."""
    valid = assets.select("h3_res7").filter(C.is_valid_cell(F.col("h3_res7"), ASSET_RES))
    return (valid.select(C.parent_cell(F.col("h3_res7"), res).alias("h3_res4"))
            .groupBy("h3_res4").agg(F.count(F.lit(1)).alias("building_count")))


def asset_totals(assets: DataFrame) -> DataFrame:
    valid = C.is_valid_cell(F.col("h3_res7"), ASSET_RES)
    return assets.select(
        F.count(F.lit(1)).alias("asset_rows"),
        F.count_distinct("line_id").alias("footprints"),
        F.count_distinct("h3_res7").alias("res7_cells"),
        F.count_distinct(F.when(valid, C.parent_cell(F.col("h3_res7"), OVERVIEW_RES))).alias("res4_cells"))


def neighborhood_k(margin: float) -> int:
    if margin < 0.2:
        return 10
    if margin > 0.5:
        return 25
    return 15


def neighborhood_cells(center_lat: float, center_lon: float, margin: float = 0.3) -> list[int]:
    """Cells within grid distance k of the centre's cell (k from margin)."""
    return C.grid_disk(center_lat, center_lon, ASSET_RES, neighborhood_k(margin))


def load_neighborhood(assets: DataFrame, center_lat: float | None = None,
                      center_lon: float | None = None, margin: float = 0.3) -> DataFrame:
    """Asset rows whose cell lies in the disk around the centre (all rows
    without a centre).  The cell list is a literal on the partition column,
    so only those partitions are listed and read."""
    if center_lat is None or center_lon is None:
        return assets
    return assets.filter(F.col("h3_res7").isin(neighborhood_cells(center_lat, center_lon, margin)))


def filter_viewport(assets: DataFrame, lat: float, lon: float, margin: float = 0.05) -> DataFrame:
    """Assets whose footprint centroid lies strictly inside the square.  The stored boxes
    that miss the square, and so the centroids in them, are left out by the scan."""
    near = assets.filter((F.col("xmin") < lon + margin) & (F.col("xmax") > lon - margin)
                         & (F.col("ymin") < lat + margin) & (F.col("ymax") > lat - margin))
    d = near.withColumn("__c", G.shape_centroid(F.col("shape")))
    c = F.col("__c")
    return d.filter((c["y"] > lat - margin) & (c["y"] < lat + margin)
                    & (c["x"] > lon - margin) & (c["x"] < lon + margin)).drop("__c")


def flag_at_risk(categorized: DataFrame, alert_names: DataFrame) -> DataFrame:
    """``at_risk`` when the asset's name is among the alert names (exact
    text); at-risk assets take the highlight colour.  The name set is
    bounded by the alert window it comes from and joined as a broadcast."""
    names = (alert_names.select(F.col("building_name").alias("__name"))
             .filter(F.col("__name").isNotNull() & (F.col("__name") != "")).distinct()
             .withColumn("__hit", F.lit(True)))
    j = categorized.join(F.broadcast(names), categorized["building_name"] == names["__name"], "left")
    at_risk = F.coalesce(F.col("__hit"), F.lit(False))
    return j.withColumns({"at_risk": at_risk,
                          "color": F.when(at_risk, F.array(*[F.lit(v) for v in AT_RISK_COLOR]))
                          .otherwise(F.col("color"))}).drop("__name", "__hit")


def footprint_extent(shapes: DataFrame) -> DataFrame:
    """Overall box and midpoint; one row, nulls when there is no shape."""
    agg = shapes.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                     F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
    return agg.withColumns({"mid_x": (F.col("xmin") + F.col("xmax")) / 2,
                            "mid_y": (F.col("ymin") + F.col("ymax")) / 2})


def sample_shapes(shapes: DataFrame, n: int = 10000, seed: int = 0, key: str = "line_id") -> DataFrame:
    """A repeatable uniform sample of ``min(n, rows)`` rows.

    Each row draws a pseudo-random rank from a hash of its key and the seed,
    so the draw does not depend on partitioning; the n smallest ranks are
    kept with a distributed top-k (partial top-n per task, then a merge).
    """
    rank = F.xxhash64(F.col(key), F.lit(seed))
    return shapes.withColumn("__rank", rank).orderBy("__rank", key).limit(n).drop("__rank")
