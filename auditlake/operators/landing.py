"""Landing work over file listings and the landed catalog: scoping, backfill windows, site
resolution, presence checks, path relayout, integrity audits and lake-to-lake replication.

Listings and catalogs hold one row per file, so these are joins and aggregations over file
metadata; only ``replicate`` touches file contents, and it does so on executors.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import paths
from auditlake.functions.times import lit_ts

PARQUET_MAGIC_HEX = "50415231"  # the four bytes "PAR1" that open and close every Parquet file
HOURS_PER_WEEK = 168


def path_type_in(path: Column, types: Iterable[str]) -> Column:
    return paths.type_value(path).isin(*list(types))


def scope_listing(listing: DataFrame, start: str, end: str, types: Iterable[str] | None = None,
                  sites: Iterable[str] | str = "all", include_tenant: bool = False) -> DataFrame:
    """Entries in a time window ``[start, end)``, of the given types and site scope.

    Pathless entries and unparseable hours are dropped. Repeated paths give one row with the
    largest listed size and the earliest listing time.
    """
    p = F.col("path")
    hour = paths.path_hour(p)
    cond = p.isNotNull() & hour.isNotNull() & (hour >= lit_ts(start)) & (hour < lit_ts(end))
    if types is not None:
        cond &= path_type_in(p, types)
    site = paths.segment(p, "siteLuid")
    if not include_tenant:
        cond &= site.isNotNull()
    scoped = listing.where(cond)
    if not isinstance(sites, str):
        scoped = scoped.where(site.isin(*list(sites)) | (F.lit(include_tenant) & site.isNull()))
    return scoped.groupBy("path").agg(F.max("file_size").alias("file_size"), F.min("listed_at").alias("listed_at"))


def scope_to_sites(listing: DataFrame, sites: DataFrame, include_tenant: bool = False) -> DataFrame:
    """Keep listing rows whose site is in a DataFrame of chosen ``site_luid`` values.

    A left-semi join: the chosen sites are one row per site.
    """
    site = paths.segment("path", "siteLuid")
    tagged = listing.withColumn("_site", site)
    kept = tagged.join(sites.select(F.col("site_luid").alias("_site")).distinct(), "_site", "left_semi")
    if include_tenant:
        kept = kept.unionByName(tagged.where(F.col("_site").isNull()))
    return kept.drop("_site")


def backfill_windows(listing: DataFrame, start: str, end: str, max_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Assign rows to consecutive windows of ``max_hours`` anchored at ``start``; the last
    window is clipped to ``end``. Rows outside ``[start, end)`` are dropped."""
    hour = paths.path_hour("path")
    s, e = lit_ts(start), lit_ts(end)
    span = F.lit(max_hours * 3600 * 1_000_000)
    k = F.floor((F.unix_micros(hour) - F.unix_micros(s)) / span)
    micros = lambda n: F.timestamp_micros(F.unix_micros(s) + n * span)
    return (
        listing.where(F.col("path").isNotNull() & hour.isNotNull() & (hour >= s) & (hour < e))
        .withColumn("window_index", k.cast("int"))
        .select(
            "listing_id", "window_index",
            micros(F.col("window_index")).alias("window_start"),
            F.least(micros(F.col("window_index") + 1), e).alias("window_end"),
        )
    )


def active_site(status: Column, suspended: Column) -> Column:
    """Active: not suspended, and trimmed lower-case status empty, null, active or unknown."""
    st = F.lower(F.trim(status))
    return (suspended.isNull() | (suspended == "")) & (st.isNull() | st.isin("", "active", "unknown"))


def resolve_sites(sites: DataFrame, requested: list[str]) -> DataFrame:
    """Resolve a site request (``all``, ``none``, content URLs or site ids) to site ids.

    ``sites`` has ``site_luid, contentUrl, status, suspendedDateTime``. Returns ``request,
    site_luid, outcome``: ``selected`` for active sites, ``inactive`` otherwise, and ``unknown``
    (null site) for an entry that names no site. Sites reached only through ``all`` carry
    request ``all``; a site named by several entries appears once per entry.
    """
    spark = sites.sparkSession
    outcome = F.when(active_site(F.col("status"), F.col("suspendedDateTime")), F.lit("selected")).otherwise(F.lit("inactive"))
    base = sites.select("site_luid", "contentUrl", outcome.alias("outcome")).distinct()
    named = [r for r in requested if r not in ("all", "none")]
    req = spark.createDataFrame([(r,) for r in dict.fromkeys(named)], "request string")
    names = base.select("site_luid", "outcome", F.explode(F.array_distinct(F.array(
        F.col("site_luid"), F.col("contentUrl")))).alias("request")).where(F.col("request").isNotNull())
    matched = req.join(names, "request").select("request", "site_luid", "outcome").distinct()
    unknown = req.join(names, "request", "left_anti").select(
        "request", F.lit(None).cast("string").alias("site_luid"), F.lit("unknown").alias("outcome"))
    out = matched.unionByName(unknown)
    if "all" in requested:
        rest = base.join(matched.select("site_luid"), "site_luid", "left_anti").select(
            F.lit("all").alias("request"), "site_luid", "outcome")
        out = out.unionByName(rest)
    return out


def with_neutral(df: DataFrame, path_col: str = "path") -> DataFrame:
    return df.withColumn("_neutral", paths.neutral_path(F.col(path_col)))


def presence(listed: DataFrame, landed: DataFrame, overwrite: bool = False) -> DataFrame:
    """Tag each listed path ``skipped`` if it landed under either layout, else ``pending``.

    A left join on the layout-neutral path; ``overwrite=True`` makes every file pending.
    """
    tagged = with_neutral(listed)
    if overwrite:
        return tagged.withColumn("status", F.lit("pending")).drop("_neutral")
    have = with_neutral(landed.select("path")).select("_neutral").distinct().withColumn("_present", F.lit(True))
    return (
        tagged.join(have, "_neutral", "left")
        .withColumn("status", F.when(F.col("_present"), F.lit("skipped")).otherwise(F.lit("pending")))
        .drop("_neutral", "_present")
    )


def pending_files(listing: DataFrame, landed: DataFrame, overwrite: bool = False) -> DataFrame:
    """Listed files that have not landed under either layout (largest listed size)."""
    listed = listing.where(F.col("path").isNotNull()).groupBy("path").agg(F.max("file_size").alias("file_size"))
    return presence(listed, landed, overwrite).where(F.col("status") == "pending").select("path", "file_size")


_DATE_BLOCK = r"y=\d{4}/m=\d{2}/d=\d{2}/h=\d{2}"
_RELAYOUT = r"^(.*?)(" + _DATE_BLOCK + r"/)((?:[^/]+/)*?)((?:eventType|entityType)=[^/]*)(/.*)?$"


def relayout(listing: DataFrame) -> DataFrame:
    """Map date-first paths to schema-first paths (type segment moved before ``y=``).

    Rejected paths get a null ``new_path`` and a reason: ``absolute``, ``traversal``,
    ``malformed_date`` or ``no_type``, checked in that order. Backslashes count as ``/``; a
    path already schema-first is returned unchanged.
    """
    p = paths.slashes(F.col("path"))
    schema_first = paths.layout(p) == "schema_first"
    has_block = p.rlike(r"(?:^|/)" + _DATE_BLOCK + r"(?:/|$)")
    type_after = p.rlike(r"(?:^|/)" + _DATE_BLOCK + r"/(?:[^/]+/)*?(?:eventType|entityType)=")
    reason = (
        F.when(p.startswith("/") | p.rlike(r"^[A-Za-z]:"), F.lit("absolute"))
        .when(p.rlike(r"(?:^|/)\.\.(?:/|$)"), F.lit("traversal"))
        .when(schema_first & has_block, F.lit(None))
        .when(~has_block, F.lit("malformed_date"))
        .when(~type_after, F.lit("no_type"))
    )
    g = lambda n: F.regexp_extract(p, _RELAYOUT, n)
    moved = F.concat(g(1), g(4), F.lit("/"), g(2), g(3), F.regexp_replace(g(5), r"^/", ""))
    new_path = F.when(reason.isNull(), F.when(schema_first, p).otherwise(moved))
    return listing.where(F.col("path").isNotNull()).select(
        "listing_id", "path", new_path.alias("new_path"), reason.alias("reason"))


def audit_integrity(landed: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Flag landed Parquet files that are under 8 bytes, lack ``PAR1`` at either end, or whose
    size differs from some listed size. One row per file and problem."""
    pq = landed.where(F.lower("path").endswith(".parquet"))
    problems = F.array_compact(F.array(
        F.when(F.col("size_bytes") < 8, F.lit("too_small")),
        F.when(F.coalesce(F.hex("head_bytes") != PARQUET_MAGIC_HEX, F.lit(True)), F.lit("bad_head")),
        F.when(F.coalesce(F.hex("tail_bytes") != PARQUET_MAGIC_HEX, F.lit(True)), F.lit("bad_tail")),
    ))
    out = pq.select("path", F.explode(problems).alias("problem"))
    if listing is not None:
        mismatch = (
            pq.select("path", "size_bytes")
            .join(listing.select("path", "file_size").where(F.col("path").isNotNull()), "path")
            .where(F.col("file_size") != F.col("size_bytes"))
            .select("path", F.lit("size_mismatch").alias("problem")).distinct()
        )
        out = out.unionByName(mismatch)
    return out


def is_readable_part(size: Column, head: Column, tail: Column) -> Column:
    return (size >= 8) & (F.hex(head) == PARQUET_MAGIC_HEX) & (F.hex(tail) == PARQUET_MAGIC_HEX)


def replicate(pending: DataFrame, src_root: str, dst_root: str, retries: int = 1,
              tasks: int | None = None) -> DataFrame:
    """Copy pending files (``path`` relative to both roots) from one lake root to another.

    Files are spread over tasks and copied on executors with ``pyarrow.fs``. Each copy goes to
    a temporary name beside its target and is renamed into place, so a reader never sees a
    partial file. Parquet copies must open and close with ``PAR1``; a failed copy is retried
    ``retries`` times. Returns one row per file with ``status`` ``copied`` or ``failed`` and
    the error.
    """
    work = pending.select("path")
    if tasks:
        work = work.repartition(tasks)
    else:
        work = work.repartition(F.xxhash64("path"))

    def copy_batches(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        src_fs, src_base = pafs.FileSystem.from_uri(src_root) if "://" in src_root else (pafs.LocalFileSystem(), src_root)
        dst_fs, dst_base = pafs.FileSystem.from_uri(dst_root) if "://" in dst_root else (pafs.LocalFileSystem(), dst_root)
        for batch in batches:
            out_path, out_status, out_error = [], [], []
            for rel in batch.column("path").to_pylist():
                status, error = "failed", None
                for _ in range(retries + 1):
                    try:
                        _copy_one(src_fs, f"{src_base}/{rel}", dst_fs, f"{dst_base}/{rel}",
                                  rel.lower().endswith(".parquet"))
                        status, error = "copied", None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                out_path.append(rel)
                out_status.append(status)
                out_error.append(error)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_path, pa.string()), pa.array(out_status, pa.string()), pa.array(out_error, pa.string())],
                names=["path", "status", "error"])

    return work.mapInArrow(copy_batches, "path string, status string, error string")


COPY_CHUNK = 8 << 20


def _copy_one(src_fs, src: str, dst_fs, target: str, parquet: bool) -> None:
    """Stream one file to a temporary name beside its target in fixed-size chunks, check the
    Parquet magic at both ends when asked, then rename it into place."""
    dst_fs.create_dir(os.path.dirname(target), recursive=True)
    folder, name = os.path.split(target)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"  # readers skip names that start with a dot
    head, tail, size = b"", b"", 0
    try:
        with src_fs.open_input_stream(src) as f, dst_fs.open_output_stream(tmp) as g:
            while True:
                chunk = f.read(COPY_CHUNK)
                if not chunk:
                    break
                if len(head) < 4:
                    head = (head + chunk)[:4]
                tail = (tail + chunk)[-4:]
                size += len(chunk)
                g.write(chunk)
        if parquet and (size < 8 or head != b"PAR1" or tail != b"PAR1"):
            raise ValueError("not a complete Parquet file")
        dst_fs.move(tmp, target)
    except Exception:
        try:
            dst_fs.delete_file(tmp)
        except Exception:
            pass
        raise


def listed_paths(listing: DataFrame) -> DataFrame:
    """Distinct listed paths with ``/`` between segments and none at the end."""
    path = F.regexp_replace(paths.slashes(F.col("path")), "/+$", "")
    return listing.select(path.alias("path")).where("path <> ''").distinct()


def missing_from(tree: str, files: DataFrame) -> DataFrame:
    """The ``path`` of each file that the tree does not hold; unsafe paths lie outside it."""

    def missing(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        store, base = pafs.FileSystem.from_uri(tree)
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("unsafe").to_pylist())
            kept = [unsafe or not store.get_file_info(f"{base}/{path}").is_file for path, unsafe in rows]
            yield batch.select(["path"]).filter(pa.array(kept, pa.bool_()))

    return files.select("path", is_unsafe(F.col("path")).alias("unsafe")).mapInArrow(missing, "path string")


def is_unsafe(path: Column) -> Column:
    """Whether a relative path would leave the tree it is put in."""
    return path.startswith("/") | path.rlike(r"(?:^|/)\.\.(?:/|$)")


def land_files(pending: DataFrame, source: DataFrame, dst_root: str, retries: int = 1) -> DataFrame:
    """Write the pending files (``path``) that ``source`` holds into the tree ``dst_root``.

    ``source`` has ``source_id``, ``path``, ``content`` and ``content_length``; the greatest id
    of a path counts. Returns ``path``, ``status`` and ``bytes`` per file. ``unsafe`` paths
    would leave the tree and are never written. ``failed`` files are missing from the source, or
    are snapshot parts that are no whole Parquet file or not as long as declared, or could not be
    written in ``retries + 1`` attempts. The rest is ``copied``, written under a hidden name and
    then renamed, so that no reader sees part of a file and a repeated task does no harm.
    """
    newest = source.groupBy("path").agg(F.max("source_id").alias("source_id"))
    wanted = pending.select("path").join(newest, "path", "left")
    files = wanted.join(source.select("source_id", "content", "content_length"), "source_id", "left")
    size = F.length("content")
    whole = is_readable_part(size, F.substring("content", 1, 4), F.substring("content", -4, 4)) & (
        F.coalesce("content_length", size) == size)
    status = (
        F.when(is_unsafe(F.col("path")), "unsafe")
        .when(F.col("content").isNull() | (F.col("path").rlike("(?:^|/)entityType=") & ~whole), "failed")
        .otherwise("copied")
    )
    checked = files.withColumn("status", status).select(
        "path", "status", F.when(F.col("status") == "copied", F.col("content")).alias("content"))

    def write_batches(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        store, base = pafs.FileSystem.from_uri(dst_root)
        for batch in batches:
            rows = []
            for path, status, content in zip(*(column.to_pylist() for column in batch.columns)):
                if status == "copied" and not _written(store, f"{base}/{path}", content, retries + 1):
                    status = "failed"
                rows.append({"path": path, "status": status, "bytes": len(content) if status == "copied" else None})
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("path", pa.string()), ("status", pa.string()), ("bytes", pa.int64())]))

    return checked.mapInArrow(write_batches, "path string, status string, bytes long")


def _written(store, target: str, content: bytes, attempts: int) -> bool:
    """Whether the file could be written whole in one of so many attempts; else nothing is left."""
    folder, name = os.path.split(target)
    for _ in range(attempts):
        hidden = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        try:
            store.create_dir(folder, recursive=True)
            with store.open_output_stream(hidden) as f:
                f.write(content)
            store.move(hidden, target)
            return True
        except OSError:
            if store.get_file_info(hidden).is_file:
                store.delete_file(hidden)
    return False


def run_outcome(results: DataFrame) -> DataFrame:
    """``success`` when no copy failed, else ``degraded``; with per-status counts."""
    return results.agg(
        F.count(F.when(F.col("status") == "copied", 1)).alias("copied"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    ).withColumn("outcome", F.when(F.col("failed") > 0, F.lit("degraded")).otherwise(F.lit("success")))
