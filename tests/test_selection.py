"""Snapshot selection on made-up landed paths."""

from datetime import datetime

from auditlake.operators import selection


def files(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "path string")


def snap(site, day, hour, entity="users", part=0):
    return f"pod=p1/siteLuid={site}/y=2026/m=06/d={day:02d}/h={hour:02d}/entityType={entity}/part-{part}.parquet"


def test_latest_per_site_keeps_each_sites_newest_hour_and_all_parts(spark):
    ps = [snap("aaa", 8, 1), snap("aaa", 8, 4), snap("aaa", 8, 4, part=1), snap("bbb", 8, 2),
          "pod=p1/y=2026/m=06/d=08/h=05/entityType=users/tenant.parquet",
          "pod=p1/siteLuid=ccc/entityType=users/undated.parquet",
          "pod=p1/siteLuid=aaa/y=2026/m=06/d=08/h=09/other.parquet"]
    got = sorted(r.path for r in selection.latest_per_site(files(spark, ps)).collect())
    assert got == sorted([snap("aaa", 8, 4), snap("aaa", 8, 4, part=1), snap("bbb", 8, 2),
                          "pod=p1/y=2026/m=06/d=08/h=05/entityType=users/tenant.parquet",
                          "pod=p1/siteLuid=ccc/entityType=users/undated.parquet"])
    manifest = selection.snapshot_manifest(selection.latest_per_site(files(spark, ps))).collect()[0]
    assert manifest.snapshot_time == "2026-06-08T05:00:00Z" and manifest.n_sources == 5


def test_latest_per_partition_and_ranks(spark):
    ps = [snap("aaa", 8, 4), snap("bbb", 8, 2), snap("bbb", 8, 4, part=1), "pod=p1/x/untyped.parquet",
          "pod=p1/siteLuid=aaa/entityType=groups/undated.parquet"]
    got = sorted(r.path for r in selection.latest_per_partition(files(spark, ps)).collect())
    assert got == sorted([snap("aaa", 8, 4), snap("bbb", 8, 4, part=1), "pod=p1/x/untyped.parquet",
                          "pod=p1/siteLuid=aaa/entityType=groups/undated.parquet"])
    ranks = {r.path: r.rank for r in selection.rank_snapshots(files(spark, ps)).collect()}
    assert ranks[snap("aaa", 8, 4)] == 1 and ranks[snap("bbb", 8, 4, part=1)] == 2 and ranks[snap("bbb", 8, 2)] == 3


def test_rank_sequence_is_exact_for_a_large_group(spark):
    ps = [snap(f"s{i % 7}", 1 + i % 28, i % 24, part=i) for i in range(3000)]
    df = files(spark, ps).repartition(13)
    got = selection.rank_snapshots(df).collect()
    assert sorted(r.rank for r in got) == list(range(1, 3001))
    expected = sorted(ps, key=lambda p: (-int(p.split("/d=")[1][:2]) * 100 - int(p.split("/h=")[1][:2]), p))
    by_rank = [r.path for r in sorted(got, key=lambda r: r.rank)]
    assert by_rank == expected


def test_delivery_gaps(spark):
    ps = [snap("old", 1, 2), snap("new", 8, 2), "pod=p1/siteLuid=und/entityType=users/u.parquet", snap("new", 8, 2, "groups")]
    got = {(r.gap, r.entity_type, r.site_luid) for r in
           selection.delivery_gaps(files(spark, ps), ["users", "groups", "flows"], "2026-06-08T06:00:00Z").collect()}
    assert got == {("missing", "flows", None), ("stale", "users", "old")}


def test_latest_pull(spark):
    rows = [(1, "reference/tenant_sites/pulled=2026-03-28T06-00-00Z/page-0.json", "{}"),
            (2, "reference/tenant_sites/pulled=2026-03-29T06-00-00Z/page-0.json", "{}"),
            (3, "reference/tenant_sites/pulled=2026-03-29T06-00-00Z/page-1.json", "{}"),
            (4, "reference/tenant_users/pulled=2026-03-27T06-00-00Z/page-0.json", "{}")]
    df = spark.createDataFrame(rows, "page_id long, path string, body string")
    got = sorted((r.entity, r.page_id, r.pulled) for r in selection.latest_pull(df).collect())
    assert got == [("tenant_sites", 2, "2026-03-29T06:00:00Z"), ("tenant_sites", 3, "2026-03-29T06:00:00Z"),
                   ("tenant_users", 4, "2026-03-27T06:00:00Z")]
