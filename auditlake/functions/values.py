"""Lenient typing of raw JSON event values, as JVM-side column expressions.

A raw line is parsed once into ``map<string, variant>``: one entry per top-level key, each value
keeping its JSON kind (string, number, boolean, object, array or null). Of repeated keys the
first value counts. Output columns are then typed from the variant with the
rules below; a value that cannot be typed becomes null, never an error.

* timestamp: ISO 8601 text with ``T``; the offset is honoured, text with no zone is UTC,
  fraction digits past microseconds are dropped. Blank, invalid or non-text values give null.
  Numbers are never read as epochs.
* bigint: a JSON integer as is, a fraction truncated toward zero, ``true``/``false`` as 1/0,
  text of a signed integer (outer white space allowed) as its value; other text gives null.
* double: numbers, booleans as 1.0/0.0, numeric text.
* boolean: JSON booleans; text ``true/1/yes`` or ``false/0/no`` in any case; other text null;
  a number is false when 0, else true; an object or array is false when empty.
* string: text as is; numbers, booleans, objects and arrays as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.paths import as_col

RAW_MAP = "map<string,variant>"
TEXT_MAP = "map<string,string>"

# Type names accepted in mappings, by the column type they produce.
TIMESTAMP_NAMES = ("datetime", "timestamp", "datetime64")
BIGINT_NAMES = ("int", "int64", "integer", "bigint", "long")
DOUBLE_NAMES = ("float", "float64", "double")
BOOLEAN_NAMES = ("bool", "boolean")

_ISO = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
    r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)
# The form that nearly all events have, which Spark's own cast reads as it is.
_USUAL_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z$"
_HAS_ZONE = r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)$"
# Spark's cast to a number skips these at the ends of a text; only white space may stand there.
_CONTROL = r"[\x00-\x08\x0E-\x1F\x7F]"
_NUM_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def spark_type(type_name: str | None) -> str:
    """Spark SQL type for a mapping's declared type name; unknown names are strings."""
    name = (type_name or "string").strip().lower()
    if name in TIMESTAMP_NAMES:
        return "timestamp"
    if name in BIGINT_NAMES:
        return "bigint"
    if name in DOUBLE_NAMES:
        return "double"
    if name in BOOLEAN_NAMES:
        return "boolean"
    return "string"


def is_blank(line: Column | str) -> Column:
    """Empty or white-space-only line; one more line separator may end it.

    Trimming stops at the first other character, where a pattern would decode the whole line first.
    """
    return F.ltrim(as_col(line), F.lit(" \t\n\x0b\f\r")).isin("", "\x85", "\u2028", "\u2029")


def parse_object(line: Column | str) -> Column:
    """Parse a line holding one JSON object into ``map<string, variant>``; null otherwise.

    The line is read as the only element of an array: the JSON reader ignores what follows a
    lone object, but not what stands between an object and the closing bracket.
    """
    return _only_object(line, RAW_MAP)


def _only_object(line: Column | str, map_type: str) -> Column:
    wrapped = F.concat(F.lit("["), as_col(line), F.lit("]"))
    parsed = F.from_json(wrapped, f"array<{map_type}>", {"allowSingleQuotes": "false"})
    # Named once here: a generator would parse the line again for every mention.
    return F.get(F.filter(F.array(parsed), lambda objects: F.size(objects) == 1), F.lit(0))[0]


def parse_texts(line: Column | str) -> Column:
    """The same lines as ``parse_object`` takes, parsed into ``map<string, string>``: each value as text.

    This costs far less than variants do. Objects and arrays keep their key order and numbers print as
    ``text_in_order`` gives them, but a string can't be told from another value with the same text.
    """
    return _only_object(line, TEXT_MAP)


def is_object_line(line: Column | str) -> Column:
    """True where ``parse_object`` gives a row, so every line is either read or malformed.

    It alone finds keys that are repeated in a nested object; for all else the cheaper parse is enough.
    """
    return parse_texts(line).isNotNull() & (~has_nested_object(line) | parse_object(line).isNotNull())


def key_path(path: str) -> list[str]:
    """Steps of a dotted source path; each step is one object key."""
    return [p for p in path.split(".")]


def _quote(key: str) -> str:
    return "['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(raw: Column | str, path: str | None, literal: bool = False) -> Column:
    """Variant value at a source path of a parsed line, or null.

    ``literal=True`` takes the whole path as one key (a key holding a dot). Otherwise the path
    is dotted: each step reads one key of an object; a missing key or a non-object step gives
    null. An empty or absent path gives null.
    """
    r = as_col(raw)
    if path is None or path == "":
        return F.lit(None).cast("variant")
    steps = [path] if literal else key_path(path)
    first = r[steps[0]]
    if len(steps) == 1:
        return first
    rest = "$" + "".join(_quote(s) for s in steps[1:])
    return F.try_variant_get(first, rest, "variant")


# JSON kinds by the first three letters of a variant's schema name.
_KIND_PREFIXES = (("STR", "string"), ("BOO", "boolean"), ("OBJ", "object"), ("ARR", "array"), ("VOI", "null"))


def kind(v: Column) -> Column:
    """JSON kind of a variant value: string, number, boolean, object, array or null.

    The variant's schema is computed once and looked up by its first three letters.
    """
    prefix = F.substring(F.schema_of_variant(v), 1, 3)
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_PREFIXES for x in pair])
    return F.coalesce(F.when(v.isNull(), F.lit("null")), kinds[prefix], F.lit("number"))


def to_text(v: Column) -> Column:
    """A variant cast to text is the string itself for text, and JSON text otherwise."""
    return F.try_variant_get(v, "$", "string")


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 text with ``T`` to a UTC timestamp; anything else gives null."""
    s = F.trim(text)
    s = F.regexp_replace(s, r"(\.\d{6})\d+", "$1")
    s = F.regexp_replace(s, r",(\d)", ".$1")
    s = F.regexp_replace(s, r"(T\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    other = F.when(s.rlike(_ISO), zoned.try_cast("timestamp"))
    return F.when(text.rlike(_USUAL_ISO), text.try_cast("timestamp")).otherwise(other)


def to_timestamp(v: Column) -> Column:
    """Only text can match the ISO pattern (numbers, booleans and JSON text of objects never
    do), so the value's kind is not needed."""
    return iso_timestamp(to_text(v))


def to_bigint(v: Column) -> Column:
    """The variant's own conversion follows the rules for every kind, but for control characters around a number."""
    n = F.try_variant_get(v, "$", "bigint")
    return F.when(n.isNotNull() & ~to_text(v).rlike(_CONTROL), n)


def to_double(v: Column, k: Column | None = None) -> Column:
    k = kind(v) if k is None else k
    s = to_text(v)
    return (
        F.when(k == "number", F.try_variant_get(v, "$", "double"))
        .when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when((k == "string") & s.rlike(_NUM_TEXT), F.trim(s).try_cast("double"))
    )


def to_boolean(v: Column, k: Column | None = None) -> Column:
    k = kind(v) if k is None else k
    low = F.lower(to_text(v))
    return (
        F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(k == "number", F.try_variant_get(v, "$", "double") != 0)
        .when((k == "string") & low.isin("true", "1", "yes"), F.lit(True))
        .when((k == "string") & low.isin("false", "0", "no"), F.lit(False))
        .when(k.isin("object", "array"), ~F.to_json(v).isin("{}", "[]"))
    )


# A JSON string, or a whole number written with a fraction of zero.
_STRING_OR_WHOLE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?![\dE])'


def canonical_json(v: Column) -> Column:
    """A variant as text that is equal for equal JSON values: keys sorted, no spacing, and ``1.0``,
    ``1.00`` and ``1`` alike. Only numbers of 10^7 and more in exponent form keep a form of their own."""
    return F.regexp_replace(F.to_json(v), _STRING_OR_WHOLE, "$1$2")


def json_path(path: str, literal: bool = False) -> str:
    """A JSON path for ``get_json_object`` that reads each step as one key."""
    steps = [path] if literal else key_path(path)
    return "$" + "".join(_quote(s) for s in steps)


def text_in_order(v: Column, line: Column, path: str, literal: bool = False) -> Column:
    """Text of a value, with objects and arrays as JSON text in their original key order and
    fractional numbers as written (``1.0`` stays ``1.0``).

    A variant stores object keys sorted and whole decimals without their fraction, so a value
    whose text opens with ``{`` or ``[``, or whose kind is a decimal, is read again from the
    line; a string that merely starts with those characters reads back unchanged. Other
    values never pay for the second read.
    """
    t = to_text(v)
    if "'" in path:
        return t  # ``get_json_object`` can't name such a key: the value's own text, with its keys sorted
    decimal = t.rlike(_NUM_TEXT) & F.schema_of_variant(v).startswith("DECIMAL")  # few texts get as far as the costly kind
    reread = t.startswith("{") | t.startswith("[") | decimal
    return F.when(reread, F.get_json_object(line, json_path(path, literal))).otherwise(t)


def typed(v: Column, type_name: str | None, k: Column | None = None) -> Column:
    """A variant value typed to a mapping's declared type (see module notes).

    ``k`` is the value's kind when already computed, so a projection can compute it once.
    """
    t = spark_type(type_name)
    if t == "timestamp":
        return to_timestamp(v)
    if t == "bigint":
        return to_bigint(v)
    if t == "double":
        return to_double(v, k)
    if t == "boolean":
        return to_boolean(v, k)
    return to_text(v)


def typed_text(found: Column, type_name: str | None) -> Column:
    """The same for a text or timestamp column, from the value's text."""
    return iso_timestamp(found) if spark_type(type_name) == "timestamp" else found


# Texts that are typed differently as a string and as another JSON value, by column type. Of numbers, infinite
# ones and NaN are parsed to a text in quotes.
_UNCLEAR = {
    "bigint": r"^(?:true|false|-?\d+\.\d.*)$",
    "double": r'^(?:true|false|".*)$',
    "boolean": r'^(?!0$|1$)["\[{\d-]',
}


def has_nested_object(line: Column | str) -> Column:
    """True for every line with an object inside its own; also for some with a brace in a text.

    The search is on bytes: ``locate`` steps through a text character by character, which takes far longer.
    """
    return F.substring(as_col(line).cast("binary"), 2, 2**31 - 1).cast("string").contains("{")


def is_unclear(text: Column, type_name: str | None) -> Column:
    """True where the typed value depends on more than its text."""
    t = spark_type(type_name)
    if t == "timestamp":
        return F.lit(False)
    if t == "string":  # whole numbers of over 38 digits print in exponent form
        return text.startswith('"') | ((F.octet_length(text) > 38) & text.rlike(r"^-?\d{39,}$"))
    if t == "bigint":
        return text.try_cast("bigint").isNull() & text.rlike(_UNCLEAR[t])
    return text.rlike(_UNCLEAR[t])


def from_text(text: Column, type_name: str | None) -> Column:
    """A string typed to a mapping's declared type; the same for any value whose text is clear."""
    t = spark_type(type_name)
    if t == "bigint":
        n = text.try_cast("bigint")
        return F.when((n.cast("string") == text) | ~text.rlike(_CONTROL), n)
    if t == "double":
        return F.when(text.rlike(_NUM_TEXT), F.trim(text).try_cast("double"))
    if t == "boolean":
        low = F.lower(text)
        return F.when(low.isin("true", "1", "yes"), F.lit(True)).when(low.isin("false", "0", "no"), F.lit(False))
    return typed_text(text, type_name)


def text_variant(text: Column) -> Column:
    """A text column as a variant string, so it can be typed like a record value."""
    return text.cast("variant")


def lost_on_coercion(v: Column, type_name: str | None) -> Column:
    """True where a non-null value becomes null when typed."""
    return (kind(v) != "null") & typed(v, type_name).isNull()
