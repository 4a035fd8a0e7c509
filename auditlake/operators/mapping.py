"""Declared transform mappings: scoping files, mapping fields, and unifying inputs.

A mapping names an output schema (ordered columns with declared types) and one or more inputs.
Each input scopes files by a folder pattern and a file-name pattern and maps every output
column to a source path in the record: a dotted path into nested objects, the token
``$eventType`` (the file's type from its path), or nothing (null).

``unify_events`` is a UNION ALL of every input, built as one scan: each line is tagged with the
inputs whose patterns match its file, exploded once per match (so a file matched by two inputs
gives its rows twice), parsed once, and projected with one expression per column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import values
from auditlake.functions.barrier import settle, settled_column
from auditlake.functions.paths import as_col, segment


TEXT_LIKE = ("string", "timestamp")  # column types that are read from a value's text alone


@dataclass(frozen=True)
class Input:
    """One input of a mapping: which files it reads and where each column comes from."""

    label: str
    folder_pattern: str
    file_pattern: str = "*"
    fields: dict[str, str | None] = field(default_factory=dict)
    recursive: bool = True


@dataclass(frozen=True)
class Mapping:
    name: str
    columns: tuple[tuple[str, str], ...]
    inputs: tuple[Input, ...]
    partition_field: str = "eventType"

    @property
    def schema_ddl(self) -> str:
        return ", ".join(f"`{n}` {values.spark_type(t)}" for n, t in self.columns)

    def only(self, names: Iterable[str]) -> Mapping:
        """The same mapping with only some columns: each costs work on every line, read or not."""
        kept = set(names)
        return replace(self, columns=tuple(c for c in self.columns if c[0] in kept))


def _segment_regex(seg: str) -> str:
    out = []
    for ch in seg:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def folder_regex(folder_pattern: str | None, recursive: bool = True) -> str:
    """Regex over a file's directory part (each segment followed by ``/``).

    ``*`` is exactly one segment, a partial wildcard such as ``pod=*`` matches within one
    segment, ``**`` is zero or more segments. The pattern matches a prefix of the directory;
    when recursive the file may sit at any depth below it. A bare single segment means
    ``**/<segment>``; an empty pattern matches every directory.
    """
    pattern = (folder_pattern or "").strip().strip("/")
    if not pattern:
        return "^(?:[^/]+/)*" if recursive else "^"
    segs = pattern.split("/")
    if len(segs) == 1 and segs[0] != "**":
        segs = ["**"] + segs
    parts = ["^"]
    for s in segs:
        if s == "**":
            parts.append("(?:[^/]+/)*")
        elif s == "*":
            parts.append("[^/]+/")
        else:
            parts.append(_segment_regex(s) + "/")
    if recursive:
        parts.append("(?:[^/]+/)*")
    return "".join(parts)


def source_regex(folder_pattern: str | None, file_pattern: str | None, recursive: bool = True) -> str:
    name = (file_pattern or "*").strip() or "*"
    return folder_regex(folder_pattern, recursive) + _segment_regex(name) + "$"


def matches_source(path: Column | str, folder_pattern: str | None, file_pattern: str | None,
                   recursive: bool = True) -> Column:
    """True where a relative path is in scope of a folder pattern and a file-name glob.

    Most paths are told apart by the pattern's plain segments, which costs less than matching the whole.
    """
    whole = as_col(path).rlike(source_regex(folder_pattern, file_pattern, recursive))
    return reduce(lambda a, b: a & b, [*_has_plain_segments(path, folder_pattern), whole])


def _has_plain_segments(path: Column | str, folder_pattern: str | None) -> list[Column]:
    """For each segment of a folder pattern without wildcards, whether the path holds it."""
    segments = (folder_pattern or "").strip().strip("/").split("/")
    return [as_col(path).contains(f"{s}/") for s in segments if s and not set(s) & set("*?")]


def _may_match(path: Column | str, inp: Input) -> Column:
    """True for every path in scope of an input, and for few others."""
    plain = _has_plain_segments(path, inp.folder_pattern)
    return reduce(lambda a, b: a & b, plain) if plain else matches_source(path, inp.folder_pattern, inp.file_pattern, inp.recursive)


def in_scope(path: Column | str, mapping: Mapping) -> Column:
    """True where a relative path is in scope of any of a mapping's inputs."""
    return reduce(lambda a, b: a | b, [matches_source(path, i.folder_pattern, i.file_pattern, i.recursive) for i in mapping.inputs])


def select_sources(catalog: DataFrame, folder_pattern: str | None, file_pattern: str | None = "*",
                   recursive: bool = True, path_col: str = "path") -> DataFrame:
    """Scope a file catalog to one mapping input's files."""
    return catalog.where(matches_source(path_col, folder_pattern, file_pattern, recursive))


def _path_type(path: Column, inp: Input, partition_field: str) -> Column:
    return F.coalesce(segment(path, partition_field), F.lit(inp.label), F.lit(""))


def _source_value(raw: Column, path: Column, inp: Input, spec: str | None, partition_field: str, spark_type: str) -> Column:
    """What one column is typed from for one input, a record value, the path type or null: text for text and
    timestamps (nested values in their original order), else a variant."""
    as_text = spark_type in TEXT_LIKE
    if spec is None or spec == "":
        return F.lit(None).cast("string" if as_text else "variant")
    if spec in ("$eventType", "$" + partition_field):
        found = _path_type(path, inp, partition_field)
        return found if as_text else values.text_variant(found)
    v = values.field(raw, spec)
    if spark_type == "string":
        return values.text_in_order(v, F.col("line"), spec)
    return values.to_text(v) if as_text else v


def _source_text(texts: Column, path: Column, inp: Input, spec: str | None, partition_field: str) -> Column:
    """The same as text, for a line without nested objects, where a path of several steps leads nowhere."""
    if spec in ("$eventType", "$" + partition_field):
        return _path_type(path, inp, partition_field)
    steps = values.key_path(spec) if spec else []
    return texts[steps[0]] if len(steps) == 1 else F.lit(None).cast("string")


def _by_input(mapping: Mapping, name: str, source: Callable[[Input, str | None], Column]) -> Column:
    """What ``source`` gives for the input that a row comes from."""
    specs = {inp.fields.get(name) for inp in mapping.inputs}
    found = [source(inp, inp.fields.get(name)) for inp in mapping.inputs]
    if len(found) == 1 or (len(specs) == 1 and not specs & {"$eventType", "$" + mapping.partition_field}):
        return found[0]
    return reduce(lambda chosen, n: chosen.when(F.col("_input") == n, found[n]), range(1, len(found)), F.when(F.col("_input") == 0, found[0]))


def well_formed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines holding one JSON object, with the parsed object as ``_raw``.

    The parse sits below an evaluation boundary, so it runs once per line however many
    columns and filters read it.
    """
    return (
        lines.where(~values.is_blank(line_col))
        .select("*", settled_column(values.parse_object(line_col), "_raw"))
        .where(F.col("_raw").isNotNull())
    )


def unify_events(lines: DataFrame, mapping: Mapping, keep: tuple[str, ...] = ()) -> DataFrame:
    """UNION ALL of every input of a mapping over a lines DataFrame (``path``, ``line``).

    Blank and malformed lines give no rows (see ``validate_event_lines`` for the report).
    ``keep`` names extra input columns to carry through, such as ``line_no``.

    Nearly every value can be typed from its text, which is cheap to parse. Only lines with nested objects, or
    with a value whose text leaves its type open, are parsed again into variants.
    """
    path, part = F.col("path"), mapping.partition_field
    conds = [matches_source("path", i.folder_pattern, i.file_pattern, i.recursive) for i in mapping.inputs]
    tags = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in enumerate(conds)]))
    # The patterns are matched once a line, along with its parse: what they cost would show in a filter before it.
    scoped = lines.where(reduce(lambda a, b: a | b, [_may_match("path", i) for i in mapping.inputs]) & ~values.is_blank("line"))
    found = F.struct(values.parse_texts("line").alias("_texts"), tags.alias("_tags"))
    parsed = scoped.select("path", "line", *keep, F.inline(F.array(found))).where("_texts is not null")
    tagged = parsed.select("path", "line", *keep, "_texts", F.explode("_tags").alias("_input"))

    texts, unclear, typed = [], [values.has_nested_object("line")], []
    for n, (name, type_name) in enumerate(mapping.columns):
        kind, text = values.spark_type(type_name), F.col(f"_t{n}")
        texts.append(_by_input(mapping, name, lambda inp, spec: _source_text(F.col("_texts"), path, inp, spec, part)).alias(f"_t{n}"))
        open_type = values.is_unclear(text, type_name)
        unclear.append(F.coalesce(open_type, F.lit(False)))
        nested = any(len(values.key_path(inp.fields.get(name) or "")) > 1 for inp in mapping.inputs)
        if nested or kind not in TEXT_LIKE:
            v = _by_input(mapping, name, lambda inp, spec: _source_value(F.col("_raw"), path, inp, spec, part, kind))
            v = values.typed_text(v, type_name) if kind in TEXT_LIKE else values.typed(v, type_name)
            typed.append(F.when(F.col("_raw").isNull(), values.from_text(text, type_name)).otherwise(v).alias(name))
        elif kind == "string":
            v = _by_input(mapping, name, lambda inp, spec: _source_value(F.col("_raw"), path, inp, spec, part, "variant"))
            typed.append(F.when(open_type, values.to_text(v)).otherwise(text).alias(name))
        else:
            typed.append(values.from_text(text, type_name).alias(name))

    found = settle(tagged.select("path", "line", *keep, "_input", *texts))
    flagged = found.select("*", reduce(lambda a, b: a | b, unclear).alias("_again"))
    looked = flagged.select("*", settled_column(F.when(F.col("_again"), values.parse_object("line")), "_raw"))
    return looked.where("not _again or _raw is not null").select(*keep, *typed)


def mappings_from_rows(rows: list) -> dict[str, Mapping]:
    """Build mappings from declared mapping rows (``field_mappings`` shape).

    Rows carry mapping, input_type, folder_pattern, file_pattern, position, out_field,
    out_type and source_path. Rows equal in mapping, input_type and position are copies.
    Output columns are ordered by position; an input lacking a column maps it to null.
    """
    by_name: dict[str, dict] = {}
    for r in rows:
        m = by_name.setdefault(r["mapping"], {"columns": {}, "inputs": {}})
        m["columns"].setdefault(int(r["position"]), (r["out_field"], r["out_type"]))
        inp = m["inputs"].setdefault(
            r["input_type"],
            {"folder": r["folder_pattern"], "file": r["file_pattern"], "fields": {}},
        )
        inp["fields"].setdefault(r["out_field"], r["source_path"])
    result = {}
    for name, m in sorted(by_name.items()):
        columns = tuple(m["columns"][p] for p in sorted(m["columns"]))
        inputs = tuple(
            Input(label=t, folder_pattern=i["folder"], file_pattern=i["file"], fields=dict(i["fields"]))
            for t, i in sorted(m["inputs"].items())
        )
        result[name] = Mapping(name=name, columns=columns, inputs=inputs)
    return result


def read_mappings(field_mappings: DataFrame) -> dict[str, Mapping]:
    """Collect a declared-mappings table (configuration, one row per mapping column)."""
    cols = ["mapping", "input_type", "folder_pattern", "file_pattern", "position", "out_field",
            "out_type", "source_path"]
    rows = [r.asDict() for r in field_mappings.select(*cols).dropDuplicates().collect()]
    return mappings_from_rows(rows)
