"""One dashboard view: everything a map page shows for a centre."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import alerts as AL
from ..operators import assets as A


@dataclass
class DashboardView:
    assets: DataFrame          # nearby assets with category, risk flag and colour
    latest: DataFrame          # newest alerts of the chosen source
    cones: DataFrame           # origin and cone of each of those alerts
    counts: DataFrame          # alert counts by source
    categories: DataFrame      # asset counts per category over the view


def dashboard_view(spark, assets: DataFrame, live: DataFrame, center_lat: float | None,
                   center_lon: float | None, margin: float = 0.3, source: str = "all",
                   limit: int = 500) -> DashboardView:
    near = A.load_neighborhood(assets, center_lat, center_lon, margin)
    latest = AL.latest_alerts(live, limit, source)
    flagged = A.flag_at_risk(A.categorize(near), latest)
    view = flagged.select("line_id", "element_type", "element_id", "h3_res7", "category", "at_risk", "color")
    return DashboardView(assets=view, latest=latest, cones=AL.alert_geometry(latest),
                         counts=AL.count_alerts(live), categories=A.category_counts(view))
