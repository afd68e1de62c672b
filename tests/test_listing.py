"""Listing a real folder: names, lengths and mtimes without reading contents; same results as a table."""


from pyspark.sql import functions as F

from sensorlake.plans import discovery
from sensorlake.sources import archives
from sensorlake.sources.folders import listing_from_folder
from sensorlake.sources.listing import ancestor_folders
from tests import logfixtures as fx


def test_folder_listing_and_discovery(spark, tmp_path):
    root = tmp_path / "AB"
    (root / "2024-11").mkdir(parents=True)
    (root / "archive").mkdir()
    (root / "2024-11" / "AB#101211124000000_Cond.csv").write_bytes(fx.COND.encode())
    (root / "2024-11" / "notes.txt").write_bytes(b"made up for the test")
    (root / "archive" / "AB101.ZIP").write_bytes(
        fx.zip_bytes({"d/AB#101211124000000_Vib.csv": fx.VIB.encode(), "d/readme.txt": b"x"})
    )
    listing = listing_from_folder(spark, str(root))
    meta = listing.select("path", "modified", "length")
    plan = meta._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    paths = sorted(r.path for r in meta.collect())
    assert paths == sorted(
        str(p) for p in [root / "2024-11" / "AB#101211124000000_Cond.csv", root / "2024-11" / "notes.txt",
                         root / "archive" / "AB101.ZIP"]
    )
    found = discovery.discover(listing, str(root), ["Cond", "Vib"]).collect()
    assert sorted((r.source_file, r.source_zip is not None) for r in found) == sorted([
        ("d/AB#101211124000000_Vib.csv", True),
        (str(root / "2024-11" / "AB#101211124000000_Cond.csv"), False),
    ])
    members = archives.zip_members(archives.archive_entries(listing)).collect()
    assert sorted(m.internal_path for m in members) == ["d/AB#101211124000000_Vib.csv", "d/readme.txt"]


def test_ancestor_folders(spark):
    df = spark.createDataFrame([("/srv/a/b.csv",), ("x.csv",)], "path string")
    got = {r.path: r.f for r in df.select("path", ancestor_folders(F.col("path")).alias("f")).collect()}
    assert got == {"/srv/a/b.csv": ["", "/srv", "/srv/a"], "x.csv": []}
