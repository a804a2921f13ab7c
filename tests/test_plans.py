"""Physical plans: pruning and pushdown reach the scan, spatial joins stay
equi-joins with no nested loop or Cartesian product."""

from firesight.operators import assets as A
from firesight.plans import jobs as J


def _plan(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_neighbourhood_reads_only_its_partitions(spark, sf001):
    assets = J.asset_table(spark, sf001)
    lat, lon = J.sample_point(spark, sf001)
    near = A.load_neighborhood(assets, lat, lon, 0.1)
    plan = _plan(near)
    assert "PartitionFilters: [h3_res7#" in plan and "INSET" in plan
    assert 0 < near.count() <= assets.count()


def test_clip_box_filter_is_pushed_to_the_scan(spark, sf001):
    from firesight.operators.shapes import clip_to_box
    fp = J.stored_footprints(spark, sf001)
    plan = _plan(clip_to_box(fp, 34.0, -120.0, 0.04))
    assert "PushedFilters: [IsNotNull(xmax), IsNotNull(xmin), IsNotNull(ymax), IsNotNull(ymin), GreaterThanOrEqual(xmax" in plan.replace("\n", " ")


def test_spatial_joins_are_equi_joins(spark, sf001):
    for df in (J.assets_at_risk(spark, sf001), J.label_buildings(spark, sf001)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_buildings_stay_put_where_pois_are_few(spark, sf001, tmp_path):
    """Neither labelling nor asset preparation shuffles footprints or joins them twice."""
    J.normalize_pois(spark, sf001).write.parquet(str(tmp_path / "pois"))
    shapes, pois = J.stored_footprints(spark, sf001), spark.read.parquet(str(tmp_path / "pois"))
    for df in (A.label_buildings(shapes, pois), A.build_assets(shapes, pois)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Join") == 1 and "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_the_viewport_reaches_the_scan(spark, sf0001):
    assert "LessThan(xmin,-119.95" in _plan(A.filter_viewport(J.asset_table(spark, sf0001), 37.0, -120.0))
