"""Whole jobs over the small lake tables: a bundle loaded twice."""

import os

from auditlake.plans import landing


def test_extract_jobs_copy_what_has_not_landed(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (landing.extract_event_files, landing.extract_snapshot_files):
        tree = f"{tmp_dir}/{job.__name__}"
        pending = {r.path for r in job(spark, root, destination=tree).where("status = 'pending'").collect()}
        report = {r.path: r for r in spark.read.parquet(f"{tree}/_report").collect()}
        assert report.keys() == pending and pending
        for path, row in report.items():
            assert (row.status == "copied") == os.path.isfile(f"{tree}/{path}")
        assert {r.run_outcome for r in report.values()} == {"degraded" if any(r.status == "failed" for r in report.values()) else "success"}
    assert spark.read.parquet(f"{tmp_dir}/extract_snapshot_files/_gaps").where("gap = 'missing'").count() > 0
