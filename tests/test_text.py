import random
import uuid

from pyspark.sql import functions as F

from firesight.functions.text import fixed4, iso_utc, read_iso_utc, title_case, uuid5_dns


def test_title_case(spark):
    df = spark.createDataFrame([("clinic;doctors day-care 3d",), ("élan vital",), (None,), ("ÅSA_x",)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Clinic;Doctors Day-Care 3D", "Élan Vital", None, "Åsa_X"]


def test_fixed4_matches_printf(spark):
    rnd = random.Random(3)
    vals = [33.12345, 0.03125, -0.03125, -0.0, -0.00001, 0.00005, 1.00005, 33.9533, -117.3961]
    vals += [rnd.uniform(-180, 180) for _ in range(3000)] + [round(rnd.uniform(-180, 180), 5) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in vals], "x double").select("x", fixed4(F.col("x")).alias("f")).collect()
    assert all(r.f == "%.4f" % r.x for r in rows)


def test_uuid5(spark):
    names = ["33.9533_-117.3961_2026-03-17_0912", "", "ünï"]
    rows = spark.createDataFrame([(n,) for n in names], "s string").select("s", uuid5_dns(F.col("s")).alias("u")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_DNS, r.s))
    assert rows[0].u == "e7585932-6079-59c8-84ed-8e609132d0ff"


def test_iso_round_trip(spark):
    df = spark.createDataFrame([("2026-06-01T00:02:38.470492Z",), ("2026-06-01 00:02:38+00:00",),
                                ("2026-06-01T00:02:38",), ("not a time",), (None,)], "s string")
    got = [r[0] for r in df.select(iso_utc(read_iso_utc(F.col("s")))).collect()]
    assert got == ["2026-06-01T00:02:38.470492Z", "2026-06-01T00:02:38Z", "2026-06-01T00:02:38Z", None, None]
