"""Reports for cleaning up a tenant: idle seats, stale workbooks, data age, storage, and join checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import values
from auditlake.functions.times import lit_ts
from auditlake.operators.landing import active_site
from auditlake.operators.lookups import ROLE_CLASSES, role_class

HOUR_MICROS = 3_600_000_000


def _filled(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def idle_seats(memberships: DataFrame, sites: DataFrame, activity: DataFrame, since: str, until: str) -> DataFrame:
    """Members with a licensed role at an active site who did nothing there from ``since`` on.

    ``activity`` is the timeline; events from ``until`` on don't count. ``last_activity`` is null for
    members who never did anything at the site.
    """
    licensed = [name for name, _ in ROLE_CLASSES]
    active = sites.where(active_site(F.col("status"), F.col("suspendedDateTime"))).select(F.col("site_luid").alias("siteLuid")).distinct()
    members = (
        memberships.where(_filled("userLuid") & _filled("siteLuid")).withColumn("role", role_class(F.col("siteRole")))
        .where(F.col("role").isin(licensed)).join(active, "siteLuid", "left_semi")
        .groupBy("userLuid", "siteLuid").agg(F.sort_array(F.collect_set("role")).alias("role_classes"))
    )
    last = activity.where(F.col("event_time") < lit_ts(until)).groupBy(
        F.col("user_id").alias("userLuid"), F.col("site_luid").alias("siteLuid")
    ).agg(F.max("event_time").alias("last_activity"))
    return members.join(last, ["userLuid", "siteLuid"], "left").where(
        F.col("last_activity").isNull() | (F.col("last_activity") < lit_ts(since))
    ).select(F.col("userLuid").alias("user_luid"), F.col("siteLuid").alias("site_luid"), "role_classes", "last_activity")


def _text(key: str) -> Column:
    return F.try_variant_get(F.col("attributes")[key], "$", "string")


def _number(key: str) -> Column:
    value = F.col("attributes")[key]
    return F.when(values.kind(value) == "number", F.try_variant_get(value, "$", "double"))


def newest_items(records: DataFrame, keys: list[str], **fields: Column) -> DataFrame:
    """One row per item of entity records with an id: of those equal in ``keys`` the greatest record id.

    ``fields`` are read from ``attributes``, the parsed record; ``id`` is the item's id as text.
    """
    items = records.select("site_luid", "record_id", values.parse_object("record").alias("attributes")).select(
        "site_luid", _text("id").alias("id"), "record_id", *(value.alias(name) for name, value in fields.items())
    ).where(F.col("id").isNotNull())
    others = [name for name in items.columns if name not in keys and name != "record_id"]
    return items.groupBy(*keys).agg(F.max(F.struct("record_id", *others)).alias("newest")).select(
        *keys, *(F.col("newest")[name].alias(name) for name in others)
    )


def stale_workbooks(records: DataFrame, views: DataFrame, since: str, until: str) -> DataFrame:
    """Workbooks of the newest snapshots without a view from ``since`` on, at any site; later than
    ``until`` doesn't count. ``last_viewed`` is null for workbooks that were never viewed."""
    workbooks = newest_items(records, ["site_luid", "id"], name=_text("name"), owner_id=_text("ownerId"), size_bytes=_number("sizeBytes"))
    last = views.where(F.col("eventTime") < lit_ts(until)).groupBy(F.col("workbookLuid").alias("id")).agg(F.max("eventTime").alias("last_viewed"))
    return workbooks.join(last, "id", "left").where(F.col("last_viewed").isNull() | (F.col("last_viewed") < lit_ts(since))).select(
        "site_luid", F.col("id").alias("workbook_id"), "name", "owner_id", "size_bytes", "last_viewed"
    )


def join_check(name: str, left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """What a join that keeps every left row would do, without making it.

    Both sides are counted per key first, so a key that many rows share on both sides costs one row.
    """
    keyed = F.lit(True)
    for one, _ in keys:
        keyed = keyed & _filled(one)
    names = [f"_k{n}" for n in range(len(keys))]
    ours = left.select(*(F.when(keyed, F.col(one)).alias(k) for (one, _), k in zip(keys, names)), keyed.alias("keyed")).groupBy(
        *names, "keyed").agg(F.count("*").alias("ours"))
    theirs = right.groupBy(*(F.col(other).alias(k) for (_, other), k in zip(keys, names))).agg(F.count("*").alias("theirs"))
    partners = F.coalesce("theirs", F.lit(0))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("ours"))), F.lit(0))

    return ours.join(theirs, names, "left").agg(
        rows(F.lit(True)).alias("left_rows"),
        rows(~F.col("keyed")).alias("keyless_rows"),
        rows(F.col("keyed") & (partners == 0)).alias("unmatched_rows"),
        rows(partners > 1).alias("multiplied_rows"),
        F.coalesce(F.sum(F.col("ours") * F.greatest(partners, F.lit(1))), F.lit(0)).alias("joined_rows"),
    ).select(F.lit(name).alias("join_name"), "*")


def data_age_at_view(facts: DataFrame, views: DataFrame) -> DataFrame:
    """Per workbook, how old its data was when it was viewed: the time since its last refresh until then.

    Views and refreshes are put in order within one hour of one workbook; what earlier hours had last is
    carried into the hour, so a workbook that everyone looks at is spread over many tasks.
    """
    state = F.lower("last_state")
    refreshes = facts.where("job is not null and item_luid is not null and completed_at is not null and refreshes").where(
        state.contains("succe") & ~state.contains("failed")
    ).select(F.col("item_luid").alias("workbook"), F.unix_micros("completed_at").alias("at"), F.lit(0).alias("views"))
    seen = views.where("eventTime is not null and workbookLuid is not null").groupBy(
        F.lower("workbookLuid").alias("workbook"), F.unix_micros("eventTime").alias("at")
    ).agg(F.count("*").alias("views"))
    hour = F.floor(F.col("at") / F.lit(HOUR_MICROS))
    both = refreshes.unionByName(seen).withColumn("hour", hour).withColumn("refreshed", F.when(F.col("views") == 0, F.col("at")))
    earlier = Window.partitionBy("workbook").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("workbook", "hour").agg(F.max("refreshed").alias("last")).select(
        "workbook", "hour", F.max("last").over(earlier).alias("carried"))
    until = Window.partitionBy("workbook", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    aged = both.join(carried, ["workbook", "hour"]).withColumn("last", F.coalesce(F.max("refreshed").over(until), "carried")).where("views > 0")
    age = F.col("at") - F.col("last")
    dated = F.sum(F.when(age.isNotNull(), F.col("views")))
    return aged.groupBy(F.col("workbook").alias("workbook_luid")).agg(
        F.sum("views").alias("views"),
        F.coalesce(F.sum(F.when(age.isNull(), F.col("views"))), F.lit(0)).alias("unrefreshed_views"),
        (F.sum(age * F.col("views")) / dated / F.lit(1e6)).alias("mean_age_s"),
        (F.max(age) / F.lit(1e6)).alias("max_age_s"),
    )


def project_storage(projects: DataFrame, workbooks: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per project, the workbooks in it and in all projects nested in it, with their bytes.

    Each round follows the parents of the places found last, and ends when there are no new ones; so
    loops end too, and a project counts once however it is reached. ``keep`` writes a table under a name
    and reads it back, so that rounds don't pile up.
    """
    tree = keep(newest_items(projects, ["id"], name=_text("name"), parent=_text("parentProjectId")), "projects")
    known = tree.select(F.col("id").alias("parent"))
    parents = keep(tree.select("id", "parent").join(known, "parent", "left_semi").select(F.col("id").alias("within"), "parent"), "parents")
    books = newest_items(workbooks, ["id"], project=_text("projectId"), size=_number("sizeBytes"))
    own = keep(books.groupBy("project").agg(F.count("*").alias("books"), F.coalesce(F.sum("size"), F.lit(0.0)).alias("bytes")), "own-storage")
    last = keep(tree.select("id", F.col("id").alias("within")), "places")
    places = last
    while not last.isEmpty():
        further = last.join(parents, "within").select("id", F.col("parent").alias("within"))
        last = keep(further.join(places, ["id", "within"], "left_anti"), "places")
        places = places.unionByName(last)
    total = places.join(own, F.col("id") == F.col("project")).groupBy(F.col("within").alias("id")).agg(
        F.sum("books").alias("total_workbooks"), F.sum("bytes").alias("total_bytes"))
    mine = own.select(F.col("project").alias("id"), F.col("books").alias("own_workbooks"), F.col("bytes").alias("own_bytes"))
    counts = ("own_workbooks", "own_bytes", "total_workbooks", "total_bytes")
    return tree.join(mine, "id", "left").join(total, "id", "left").select(
        F.col("id").alias("project_id"), "site_luid", "name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts)
    )
