"""Type-2 history of entities over a sequence of snapshots, and differences between two pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import paths, values
from auditlake.operators.landing import is_readable_part

ID_KEYS = ("id", "gid")
SITE_KEYS = ("siteUUID", "siteLuid")


def usable_snapshots(landed: DataFrame) -> DataFrame:
    """Every dated snapshot without a corrupt part: its type, site and hour, its place in the sequence
    of its site's snapshots of that type, and the hour of the next one.

    There is one row per snapshot, so the sequence of a type and site is short.
    """
    parts = landed.where(F.lower("path").endswith(".parquet")).select(
        paths.segment("path", "entityType").alias("entity_type"),
        paths.segment("path", "siteLuid").alias("site_luid"),
        paths.path_hour("path").alias("hour"),
        is_readable_part(F.col("size_bytes"), F.col("head_bytes"), F.col("tail_bytes")).alias("readable"),
    )
    whole = (
        parts.where(F.col("entity_type").isNotNull() & F.col("hour").isNotNull())
        .groupBy("entity_type", "site_luid", "hour").agg(F.min("readable").alias("readable")).where("readable")
    )
    in_turn = Window.partitionBy("entity_type", "site_luid").orderBy("hour")
    return whole.select(
        "entity_type", "site_luid", "hour",
        F.row_number().over(in_turn).alias("turn"), F.lead("hour").over(in_turn).alias("next_hour"),
    )


def content_digest(attributes: Column) -> Column:
    """A digest that JSON objects share if they are equal but for key order, spacing and null attributes."""
    kept = F.filter(F.map_entries(attributes), lambda e: ~F.is_variant_null(e["value"]))
    texts = F.transform(kept, lambda e: F.concat(F.to_json(F.array(e["key"])), values.canonical_json(e["value"])))
    return F.unhex(F.sha2(F.concat_ws("\n", F.array_sort(texts)), 256))


def entity_history(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Each version of each entity with the time from and until which it held.

    A version is a run of consecutive snapshots of a type and site that hold the entity with equal
    content. Only digests are moved, not records; and of an entity there is one row per snapshot,
    so no window is long.
    """
    snapshots = usable_snapshots(landed)
    path = F.col("part_path")
    found = records.select(
        paths.segment(path, "entityType").alias("entity_type"),
        paths.segment(path, "siteLuid").alias("site_luid"),
        paths.path_hour(path).alias("hour"),
        "record_id",
        values.parse_object("record").alias("attributes"),
    ).select(
        "entity_type", "site_luid", "hour", "record_id",
        F.coalesce(*(F.try_variant_get(F.col("attributes")[key], "$", "string") for key in ID_KEYS)).alias("entity_id"),
        content_digest(F.col("attributes")).alias("digest"),
    ).where(F.col("entity_id").isNotNull())
    entity = ["entity_type", "site_luid", "entity_id"]
    single = found.groupBy(*entity, "hour").agg(F.max(F.struct("record_id", "digest")).alias("last"))
    s = snapshots.withColumnRenamed("entity_type", "_type").withColumnRenamed("site_luid", "_site").withColumnRenamed("hour", "_hour")
    same = (F.col("entity_type") == F.col("_type")) & F.col("site_luid").eqNullSafe(F.col("_site")) & (F.col("hour") == F.col("_hour"))
    placed = single.join(s, same).select(*entity, "hour", "next_hour", "turn", "last.*")
    by_turn = Window.partitionBy(*entity).orderBy("turn")
    goes_on = (F.lag("turn").over(by_turn) == F.col("turn") - 1) & (F.lag("digest").over(by_turn) == F.col("digest"))
    runs = placed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_turn))
    return runs.groupBy(*entity, "run").agg(
        F.min("hour").alias("valid_from"),
        F.max(F.struct("turn", "next_hour"))["next_hour"].alias("valid_to"),
        F.min(F.struct("turn", "record_id"))["record_id"].alias("record_id"),
    ).select(*entity, "valid_from", "valid_to", "record_id")


def _newest_two_pulls(pages: DataFrame, entity: str) -> DataFrame:
    """The pages of the last two pulls of a list, with ``is_new`` for the later one; none if there is but one."""
    pull = paths.segment("path", "pulled")
    tagged = pages.where(F.col("path").rlike(rf"(?:^|/)reference/{entity}/")).select("page_id", "body", pull.alias("pull"))
    last = [row["pull"] for row in tagged.where("pull is not null").select("pull").distinct().orderBy(F.desc("pull")).limit(2).collect()]
    if len(last) < 2:
        return tagged.limit(0).withColumn("is_new", F.lit(True))
    return tagged.where(F.col("pull").isin(last)).withColumn("is_new", F.col("pull") == last[0])


def site_changes(pages: DataFrame, entity: str = "tenant_sites", items_key: str = "sites") -> DataFrame:
    """Every attribute of every site that differs between the last two pulls, with both values.

    Values are compared as JSON, and a missing attribute equals null. A site that only one pull
    holds gives a row for each of its attributes.
    """
    pulls = _newest_two_pulls(pages, entity)
    texts, kinds = (F.from_json("body", f"struct<`{items_key}`: array<map<string,{kind}>>>")[items_key] for kind in ("string", "variant"))
    items = pulls.select("is_new", "page_id", F.posexplode(F.arrays_zip(texts.alias("texts"), kinds.alias("kinds"))).alias("place", "item"))
    site = F.coalesce(*(F.when(F.col("item.texts")[key] != "", F.col("item.texts")[key]) for key in SITE_KEYS))
    known = items.withColumn("site_luid", site).where(F.col("site_luid").isNotNull())
    latest = known.groupBy("site_luid", "is_new").agg(F.max(F.struct("page_id", "place")).alias("at"))
    chosen = known.join(latest, ["site_luid", "is_new"]).where((F.col("page_id") == F.col("at.page_id")) & (F.col("place") == F.col("at.place")))
    attributes = chosen.select("site_luid", "is_new", F.explode(F.map_keys("item.texts")).alias("attribute"), "item").where(
        ~F.col("attribute").isin(*SITE_KEYS)
    )
    value = F.struct(
        F.col("item.texts")[F.col("attribute")].alias("text"),
        values.canonical_json(F.col("item.kinds")[F.col("attribute")]).alias("json"),
    )
    valued = attributes.select("site_luid", "is_new", "attribute", value.alias("value")).where("value.json <> 'null'")
    both = valued.groupBy("site_luid", "attribute").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("value"))).alias("new")
    )
    held = latest.groupBy("site_luid").agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("in_new"))
    change = F.when(F.col("only_new"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    return both.where(~F.col("old.json").eqNullSafe(F.col("new.json"))).join(held, "site_luid").select(
        "site_luid", "attribute", change.alias("change"), F.col("old.text").alias("old_value"), F.col("new.text").alias("new_value")
    )
