"""Schema work on raw event lines: validation, inferred (auto) schemas, auto mapping, and
value-kind audits of declared mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import paths, values
from auditlake.functions.barrier import settle
from auditlake.functions.times import hour_text
from auditlake.operators.mapping import Mapping, matches_source, well_formed


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that is not one JSON object (reason ``malformed``), plus one
    ``file_failed`` row per file holding such a line (a strict read fails that file)."""
    bad = (
        lines.where(~values.is_blank("line"))
        .where(~values.is_object_line("line"))
        .select("path", F.col("line_no").cast("int").alias("line_no"), F.lit("malformed").alias("reason"))
    )
    failed = bad.select("path").distinct().select(
        "path", F.lit(None).cast("int").alias("line_no"), F.lit("file_failed").alias("reason"))
    return bad.unionByName(failed)


def malformed_by_block(lines: DataFrame) -> DataFrame:
    """The ``malformed`` rows of ``validate_event_lines`` for lines that come as ``path, block, line``.

    One pass over the lines: each block of a file gives its number of lines and the places of malformed ones
    within it, and the counts of the file's earlier blocks turn these into line numbers.
    """
    bad = ~values.is_blank("line") & ~values.is_object_line("line")
    rows = lines.select("path", "block", F.monotonically_increasing_id().alias("row_id"), bad.alias("bad"))
    blocks = rows.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.collect_list(F.when(F.col("bad"), F.col("row_id"))).alias("bad_ids"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        "path", "offset", "first_id", F.explode("bad_ids").alias("row_id"))
    return places.select(
        "path", (F.col("offset") + F.col("row_id") - F.col("first_id")).cast("int").alias("line_no"), F.lit("malformed").alias("reason"))


def quarantine_report(lines: DataFrame, mappings: dict[str, Mapping]) -> DataFrame:
    """Malformed lines each mapping would quarantine: mapping, path, line number and the line.

    A line is quarantined by every mapping with an input whose folder and file patterns match
    its path, so a line in scope of two mappings gives two rows. One scan decides all mappings:
    each malformed line carries the names of the mappings in scope and is exploded over them,
    with no shuffle and no rescan per mapping.
    """
    in_scope = []
    for name, m in sorted(mappings.items()):
        cond = None
        for i in m.inputs:
            c = matches_source("path", i.folder_pattern, i.file_pattern, i.recursive)
            cond = c if cond is None else cond | c
        if cond is not None:
            in_scope.append(F.when(cond, F.lit(name)))
    if not in_scope:
        return lines.sparkSession.createDataFrame([], "mapping string, path string, line_no int, line string")
    bad = lines.where(~values.is_blank("line")).where(~values.is_object_line("line"))
    return bad.select(
        F.explode(F.array_compact(F.array(*in_scope))).alias("mapping"),
        "path", F.col("line_no").cast("int").alias("line_no"), "line")


def _typed_event_lines(lines: DataFrame, partition_field: str) -> DataFrame:
    scoped = lines.where(F.col("path").rlike(r"(?:^|/)" + partition_field + "="))
    return well_formed(scoped).withColumn("_ptype", paths.segment("path", partition_field))


def infer_schema(lines: DataFrame, partition_field: str = "eventType", with_keys: bool = False) -> DataFrame:
    """The superset of top-level keys over all well-formed lines of typed files.

    One row per key (exactly as written; a dotted key is one name) plus the partition field at
    position 0; the other keys follow in ascending binary order. A key is ``datetime`` when it
    has at least one non-null, non-blank value and every such value is ISO 8601 text with ``T``;
    otherwise ``string``. Keys equal but for case get ``_2``, ``_3``... in order.
    ``types_seen`` counts the path types whose lines carry the key in the record (for the
    partition field too; 0 when no record carries it). ``with_keys`` adds the
    source ``key`` of each field.
    """
    ev = _typed_event_lines(lines, partition_field)
    kv = settle(ev.select("_ptype", F.explode("_raw").alias("key", "v")).select("_ptype", "key", values.to_text("v").alias("text")))
    text = F.col("text")  # null for a JSON null; of other values only text can be blank or a time
    present = text.isNotNull() & ~values.is_blank(text)
    is_ts = text.contains("T") & values.iso_timestamp(text).isNotNull()
    per_type = kv.groupBy("key", "_ptype").agg(
        F.max(present.cast("int")).alias("_any"),
        F.min(F.when(present, is_ts.cast("int"))).alias("_all_ts"),
    )
    keys = per_type.groupBy("key").agg(
        F.max("_any").alias("_any"), F.min("_all_ts").alias("_all_ts"), F.count(F.lit(1)).alias("types_seen"))
    others = keys.where(F.col("key") != partition_field).select(
        "key", F.col("key").alias("field"),
        F.when((F.col("_any") == 1) & (F.col("_all_ts") == 1), F.lit("datetime")).otherwise(F.lit("string")).alias("type"),
        "types_seen",
    )
    spark = lines.sparkSession
    part_seen = keys.where(F.col("key") == partition_field).select("types_seen")
    part = spark.createDataFrame([(partition_field, partition_field, "string")], "key string, field string, type string") \
        .crossJoin(part_seen.agg(F.coalesce(F.max("types_seen"), F.lit(0)).alias("types_seen")))
    w_pos = Window.orderBy("field")
    w_case = Window.partitionBy(F.lower("field")).orderBy("field")
    ranked = (
        others.withColumn("position", F.row_number().over(w_pos).cast("int"))
        .withColumn("_dup", F.row_number().over(w_case))
        .withColumn("field", F.when(F.col("_dup") > 1, F.concat("field", F.lit("_"), F.col("_dup").cast("string")))
                    .otherwise(F.col("field")))
    )
    cols = ["position", "field", "type", "types_seen"] + (["key"] if with_keys else [])
    return part.select(F.lit(0).alias("position"), "field", "type", "types_seen", "key").unionByName(
        ranked.select("position", "field", "type", "types_seen", "key")).select(*cols)


def auto_map(lines: DataFrame, schema_rows: list[tuple[str, str, str]], partition_field: str = "eventType",
             hour_column: str = "snapshot_time") -> DataFrame:
    """Wide table of every inferred key, mapped by name.

    ``schema_rows`` is (output name, source key, type) in position order. The partition column
    always comes from the path, overriding the record; ``hour_column`` is the path's hour as
    ``yyyy-MM-ddTHH:00:00Z`` text, ``""`` when undated.
    """
    ev = _typed_event_lines(lines, partition_field)
    raw, line = F.col("_raw"), F.col("line")
    staged = settle(ev.select("path", "_ptype", *[
        (values.text_in_order(raw[src], line, src, literal=True) if values.spark_type(t) == "string" else values.to_text(raw[src])).alias(f"_v{n}")
        for n, (_, src, t) in enumerate(schema_rows)]))
    cols = [(F.col("_ptype") if name == partition_field else values.typed_text(F.col(f"_v{n}"), t)).alias(name)
            for n, (name, _, t) in enumerate(schema_rows)]
    hour = F.coalesce(hour_text(paths.path_hour("path")), F.lit(""))
    return staged.select(*cols, hour.alias(hour_column))


def schema_rows(schema: DataFrame) -> list[tuple[str, str, str]]:
    """Collect an inferred schema with keys (one row per key; bounded by the key vocabulary)."""
    return [(r["field"], r["key"], r["type"]) for r in schema.orderBy("position").collect()]


def type_conflicts(lines: DataFrame, rules: list[dict]) -> DataFrame:
    """Counts of JSON value kinds and of values lost to coercion, per declared non-string column.

    ``rules`` are declared mapping rows (mapping, input_type, out_field, out_type, source_path);
    rules for string columns or for ``$`` tokens are ignored. One scan: each line emits one
    (rule, kind, lost) entry per rule of its path type, then a single aggregation counts them.
    """
    use = [r for r in rules if values.spark_type(r["out_type"]) != "string"
           and r["source_path"] is not None and not str(r["source_path"]).startswith("$")]
    ev = well_formed(lines).withColumn("_ptype", paths.segment("path", "eventType"))
    entries = []
    for n, r in enumerate(use):
        v = values.field(F.col("_raw"), r["source_path"])
        entries.append(F.when(F.col("_ptype") == r["input_type"], F.struct(
            F.lit(n).alias("rule"), values.kind(v).alias("kind"),
            values.lost_on_coercion(v, r["out_type"]).alias("lost"))))
    if not entries:
        return lines.sparkSession.createDataFrame([], _TYPE_CONFLICT_SCHEMA)
    ex = ev.where(F.col("_ptype").isin(*{r["input_type"] for r in use})).select(
        F.explode(F.array_compact(F.array(*entries))).alias("e"))
    counts = ex.groupBy(F.col("e.rule").alias("rule")).agg(
        *[F.count(F.when(F.col("e.kind") == k, 1)).alias(f"n_{k}") for k in ("string", "number", "boolean")],
        F.count(F.when(F.col("e.kind").isin("object", "array"), 1)).alias("n_object"),
        F.count(F.when(F.col("e.kind") == "null", 1)).alias("n_null"),
        F.count(F.when(F.col("e.lost"), 1)).alias("n_lost"),
    )
    spark = lines.sparkSession
    rule_df = spark.createDataFrame(
        [(n, r["mapping"], r["input_type"], r["out_field"]) for n, r in enumerate(use)],
        "rule int, mapping string, input_type string, out_field string")
    zero = F.lit(0).cast("bigint")
    return rule_df.join(F.broadcast(counts), "rule", "left").select(
        "mapping", "input_type", "out_field",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_string", "n_number", "n_boolean", "n_object", "n_null", "n_lost")])


_TYPE_CONFLICT_SCHEMA = ("mapping string, input_type string, out_field string, n_string bigint, n_number bigint, "
                         "n_boolean bigint, n_object bigint, n_null bigint, n_lost bigint")


def mapping_rules(field_mappings: DataFrame) -> list[dict]:
    """Collect declared mapping rows (configuration; one row per mapping column)."""
    cols = ["mapping", "input_type", "out_field", "out_type", "source_path", "position"]
    return [r.asDict() for r in field_mappings.select(*cols).dropDuplicates().orderBy("mapping", "input_type", "position").collect()]
