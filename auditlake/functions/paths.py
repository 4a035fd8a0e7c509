"""Column expressions that read the landing tree's path segments.

A landed path looks like ``pod=<p>/siteLuid=<s>/y=YYYY/m=MM/d=DD/h=HH/eventType=<t>/<file>``
(date-first) or with the type segment before ``y=`` (schema-first). Segments are read only
when whole: ``k=v`` is found where ``k=`` begins a segment, i.e. at the start of the path or
right after a ``/``. Everything here is a JVM-side expression, so it stays inside whole-stage
codegen and costs one regex evaluation per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE_KEYS = ("eventType", "entityType")

_TYPE_SEGMENT = r"(?:^|/)(eventType|entityType)=([^/]*)"
_DATE_SEGMENT = r"(?:^|/)y="


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slashes(path: Column | str) -> Column:
    """The path with backslashes read as ``/``."""
    return F.translate(as_col(path), "\\", "/")


def segment(path: Column | str, key: str) -> Column:
    """Value of the first whole ``key=`` segment, or null when the path has none."""
    p = as_col(path)
    pattern = r"(?:^|/)" + re.escape(key) + r"=([^/]*)"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1))


def type_key(path: Column | str) -> Column:
    """``eventType`` or ``entityType``, whichever segment comes first; null if neither."""
    p = as_col(path)
    return F.when(p.rlike(_TYPE_SEGMENT), F.regexp_extract(p, _TYPE_SEGMENT, 1))


def type_value(path: Column | str) -> Column:
    """Value of the first ``eventType=`` or ``entityType=`` segment."""
    p = as_col(path)
    return F.when(p.rlike(_TYPE_SEGMENT), F.regexp_extract(p, _TYPE_SEGMENT, 2))


def typed_segment(path: Column | str, key: str) -> Column:
    """Value of the ``key=`` segment, where key is ``eventType`` or ``entityType``."""
    return segment(path, key)


def _digits(p: Column, key: str) -> Column:
    """The first ``key=`` segment's value as an int when it is all digits, else null."""
    return F.regexp_extract(p, r"(?:^|/)" + key + r"=(\d+)(?:/|$)", 1).try_cast("int")


def path_hour(path: Column | str) -> Column:
    """Hour of the path as a UTC timestamp from its y=, m=, d=, h= segments.

    A missing ``h=`` means hour 0. A missing or non-numeric y, m or d, an invalid h, or an
    impossible date gives null.
    """
    p = as_col(path)
    h = F.when(p.rlike(r"(?:^|/)h="), _digits(p, "h")).otherwise(F.lit(0))
    return F.try_make_timestamp(_digits(p, "y"), _digits(p, "m"), _digits(p, "d"), h, F.lit(0), F.lit(0), F.lit("UTC"))


def path_day(path: Column | str) -> Column:
    """Date of the path from its y=, m= and d= segments; null if one is missing or the date impossible."""
    p = as_col(path)
    noon = F.try_make_timestamp(_digits(p, "y"), _digits(p, "m"), _digits(p, "d"), F.lit(12), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.date_from_unix_date(F.floor(F.unix_seconds(noon) / 86400).cast("int"))


def layout(path: Column | str) -> Column:
    """``schema_first`` if the type segment precedes ``y=``, ``date_first`` if ``y=`` comes
    first, else null."""
    p = as_col(path)
    t_pos = F.regexp_instr(p, F.lit(_TYPE_SEGMENT))
    y_pos = F.regexp_instr(p, F.lit(_DATE_SEGMENT))
    return (
        F.when((t_pos > 0) & (y_pos > 0) & (t_pos < y_pos), F.lit("schema_first"))
        .when((t_pos > 0) & (y_pos > 0) & (y_pos < t_pos), F.lit("date_first"))
    )


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(as_col(path), r"([^/]*)$", 1)


def neutral_path(path: Column | str) -> Column:
    """Layout-neutral key of a path, so a date-first and a schema-first copy of one file
    compare equal.

    Moving the type segment to just after the y/m/d/h block is a function of the path with
    that segment removed and of the segment itself, so the pair is used as the key. Backslashes
    read as ``/``.
    """
    p = slashes(path)
    seg = F.regexp_extract(p, _TYPE_SEGMENT, 0)
    seg = F.regexp_replace(seg, r"^/", "")
    rest = F.regexp_replace(p, r"^(?:eventType|entityType)=[^/]*/?", "")
    rest = F.regexp_replace(rest, r"/(?:eventType|entityType)=[^/]*", "")
    return F.concat_ws("\u0000", rest, seg)
