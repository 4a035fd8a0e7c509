"""Landing operators on made-up listings and landed files."""

import os

from auditlake.operators import landing
from auditlake.plans import landing as plans

LP = "pod=p/siteLuid=s1/y=2026/m=03/d=27/h=05/eventType=Login/f.txt"
SF = "pod=p/siteLuid=s1/eventType=Login/y=2026/m=03/d=27/h=05/f.txt"


def test_pending_files_sees_either_layout(spark):
    listing = spark.createDataFrame([(1, LP, 10), (2, LP, 12), (3, LP.replace("f.txt", "g.txt"), 5), (4, None, 1)],
                                    "listing_id long, path string, file_size long")
    landed = spark.createDataFrame([(SF,)], "path string")
    got = [(r.path, r.file_size) for r in landing.pending_files(listing, landed).collect()]
    assert got == [(LP.replace("f.txt", "g.txt"), 5)]
    assert len(landing.pending_files(listing, landed, overwrite=True).collect()) == 2


def test_scope_listing_and_backfill(spark):
    rows = [(1, LP, 10, None), (2, LP, 12, None), (3, "pod=p/y=2026/m=03/d=27/h=05/eventType=Login/t.txt", 1, None),
            (4, "pod=p/siteLuid=s1/y=2026/m=03/d=29/h=00/eventType=Login/late.txt", 1, None),
            (5, "pod=p/siteLuid=s1/y=2026/m=03/d=27/h=05/eventType=Logout/x.txt", 1, None), (6, None, 1, None)]
    df = spark.createDataFrame(rows, "listing_id long, path string, file_size long, listed_at timestamp")
    got = [(r.path, r.file_size) for r in landing.scope_listing(df, "2026-03-27T00:00:00Z", "2026-03-29T00:00:00Z", ["Login"]).collect()]
    assert got == [(LP, 12)]
    w = {r.listing_id: r.window_index for r in landing.backfill_windows(df, "2026-03-20T00:00:00Z", "2026-03-29T00:00:00Z", 168).collect()}
    assert w == {1: 1, 2: 1, 3: 1, 5: 1}


def test_audit_integrity(spark):
    rows = [("a.parquet", 100, b"PAR1", b"PAR1"), ("b.PARQUET", 5, b"PAR1", b"AR1\x00"), ("c.parquet", 100, b"PAR1", b"xxxx"),
            ("d.txt", 3, b"{", b"}")]
    landed = spark.createDataFrame(rows, "path string, size_bytes long, head_bytes binary, tail_bytes binary")
    listing = spark.createDataFrame([("a.parquet", 100), ("a.parquet", 90)], "path string, file_size long")
    got = sorted((r.path, r.problem) for r in landing.audit_integrity(landed, listing).collect())
    assert got == [("a.parquet", "size_mismatch"), ("b.PARQUET", "bad_tail"), ("b.PARQUET", "too_small"),
                   ("c.parquet", "bad_tail")]


def test_resolve_sites(spark):
    sites = spark.createDataFrame([
        ("id1", "site01", "Active", None), ("id2", "site02", " SUSPENDED ", None), ("id3", "site03", None, ""),
        ("id4", "site04", "active", "2026-01-01")],
        "site_luid string, contentUrl string, status string, suspendedDateTime string")
    got = sorted((r.request, r.site_luid, r.outcome) for r in landing.resolve_sites(sites, ["all", "site02", "id1", "nope"]).collect())
    assert got == [("all", "id3", "selected"), ("all", "id4", "inactive"), ("id1", "id1", "selected"),
                   ("nope", None, "unknown"), ("site02", "id2", "inactive")]


def test_replicate_copies_atomically_and_rejects_broken_parquet(spark, tmp_dir):
    src, dst = f"{tmp_dir}/src", f"{tmp_dir}/dst"
    os.makedirs(f"{src}/a")
    with open(f"{src}/a/ok.txt", "w") as f:
        f.write("{}\n")
    # A deliberately broken Parquet file, made up for the test.
    with open(f"{src}/a/bad.parquet", "wb") as f:
        f.write(b"PAR1junk")
    pending = spark.createDataFrame([("a/ok.txt",), ("a/bad.parquet",), ("a/missing.txt",)], "path string")
    res = landing.replicate(pending, src, dst)
    got = {r.path: r.status for r in res.collect()}
    assert got == {"a/ok.txt": "copied", "a/bad.parquet": "failed", "a/missing.txt": "failed"}
    assert open(f"{dst}/a/ok.txt").read() == "{}\n"
    assert not os.path.exists(f"{dst}/a/bad.parquet")
    assert landing.run_outcome(res).collect()[0].outcome == "degraded"


def test_pending_files_are_copied_once(spark, tmp_dir):
    """Made-up source files: whole, empty, broken, wrongly declared, missing and unsafe ones."""
    root, tree = f"{tmp_dir}/tables", f"{tmp_dir}/tree"
    os.makedirs(tree)
    part, event = "pod=p/entityType=users/{}.parquet", "pod=p/eventType=Login/{}.txt"
    whole = b"PAR1 data PAR1"
    source = [(1, event.format("a"), b"old", None), (2, event.format("a"), b"{}", 99), (3, event.format("empty"), b"", 0),
              (4, part.format("ok"), whole, len(whole)), (5, part.format("long"), whole, 99), (6, part.format("cut"), b"PAR1", None),
              (7, "up/x.txt", b"x", None), (8, event.format("landed"), b"x", None)]
    listed = [p for _, p, _, _ in source[:6]] + [event.format("gone"), "/up/x.txt", "up/../up/x.txt", "up\\x.txt", "up/x.txt/",
                                                 event.format("landed"), "", None]
    tables = {
        "source_files": (source, "source_id long, path string, content binary, content_length long"),
        "file_listing": ([(i, p, 1) for i, p in enumerate(listed)], "listing_id long, path string, file_size long"),
        "landed_files": ([(event.format("landed"),)], "path string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    got = {r["path"]: tuple(r)[1:] for r in plans.replicate_pending_files(spark, root, tree).collect()}
    bad = ("failed", None, "degraded")
    assert got == {
        event.format("a"): ("copied", 2, "degraded"), event.format("empty"): ("copied", 0, "degraded"),
        part.format("ok"): ("copied", 14, "degraded"), "up/x.txt": ("copied", 1, "degraded"),
        part.format("long"): bad, part.format("cut"): bad, event.format("gone"): bad,
        "/up/x.txt": ("unsafe", None, "degraded"), "up/../up/x.txt": ("unsafe", None, "degraded"),
    }
    files = {os.path.relpath(os.path.join(d, f), tree) for d, _, names in os.walk(tree) for f in names if not f.endswith(".crc")}
    assert files == {p for p, r in got.items() if r[0] == "copied"}
    assert open(f"{tree}/{event.format('a')}", "rb").read() == b"{}"
    again = plans.replicate_pending_files(spark, root, tree).collect()
    assert {r["path"] for r in again} == {p for p, r in got.items() if r[0] != "copied"}
