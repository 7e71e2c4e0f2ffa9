"""Parsing, classifying and encoding landed JSON payloads.

A payload is the JSON text the provider answer was landed as: an array of bar
objects, a single bar object, an error envelope `{"error": "..."}`, or junk.
Numbers may be the bare tokens `NaN`, `Infinity` and `-Infinity`, as Python's
serialiser writes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schemas import PAYLOAD_SCHEMA

# The parser stops after the first JSON value and ignores the rest. So a text is
# parsed as the first element of an array with a known second one: only if the text
# is one complete value does the parser find both.
_STRICT = {"allowSingleQuotes": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_char(d: Column) -> Column:
    return F.regexp_extract(d, r"^\s*(\S)", 1)


def is_one_value(data: str | Column = "data") -> Column:
    """The text is exactly one complete JSON value (bare NaN and Infinity allowed)."""
    parts = F.from_json(F.concat(F.lit("["), _col(data), F.lit(',"end"]')), "array<string>", _STRICT)
    return F.coalesce(_only_if(parts, lambda x: F.get(x, F.lit(1)) == "end").isNotNull(), F.lit(False))


def _only_if(parts: Column, second: Callable[[Column], Column]) -> Column:
    """The parsed pair if it is one and its second element is right; it is parsed once."""
    return F.get(F.filter(F.array(parts), lambda x: (F.size(x) == 2) & second(x)), F.lit(0))


def parse_bars(data: str | Column = "data") -> Column:
    """The payload as `array<struct<bar>>`, or null when it holds no bar array.

    A lone bar object parses as a one-element array; an error envelope parses
    as one all-null bar. A field of the wrong JSON type is null in that bar
    only, and NaN stays NaN. Text that is not one complete JSON value is null.
    """
    d = _col(data)
    arrays = F.from_json(F.concat(F.lit("["), d, F.lit(",[]]")), T.ArrayType(PAYLOAD_SCHEMA), _STRICT)
    objects = F.from_json(F.concat(F.lit("["), d, F.lit(",null]")), PAYLOAD_SCHEMA, _STRICT)
    first = _first_char(d)
    return F.when(
        first == "[", F.get(_only_if(arrays, lambda x: F.size(F.get(x, F.lit(1))) == 0), F.lit(0))
    ).when(first == "{", F.slice(_only_if(objects, lambda x: F.get(x, F.lit(1)).isNull()), 1, 1))


def json_value(data: str | Column = "data") -> Column:
    """The payload as a schemaless `variant`, null unless it is one complete value.

    JSON `null` gives a variant null, which is not SQL null. An object with a
    repeated key has no variant, though it is valid JSON.
    """
    d = _col(data)
    return F.when(is_one_value(d), F.from_json(d, "variant"))


def json_kind(data: str | Column) -> Column:
    """Type of the payload's single top-level JSON value, null when invalid.

    One of array, object, string, number, boolean or null.
    """
    first = _first_char(_col(data))
    return (
        F.when(~is_one_value(data), F.lit(None).cast("string"))
        .when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def array_elements(value: Column) -> Column:
    """Elements of a variant array as `array<variant>`, null for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def has_object_element(value: Column) -> Column:
    """True when a variant array holds at least one JSON object."""
    return F.exists(
        array_elements(value),
        lambda x: F.startswith(F.schema_of_variant(x), F.lit("OBJECT")),
    )


def object_fields(data: str | Column = "data") -> Column:
    """Key and text of each field when the payload is one JSON object, null for anything else.

    A key that is repeated in the payload is repeated here.
    """
    d = _col(data)
    objects = F.from_json(F.concat(F.lit("["), d, F.lit(",null]")), "array<map<string,string>>", _STRICT)
    one = F.get(_only_if(objects, lambda x: F.get(x, F.lit(1)).isNull()), F.lit(0))
    return F.when(_first_char(d) == "{", F.map_entries(one))


def array_texts(data: str | Column = "data") -> Column:
    """The text of each element when the payload is one JSON array, null for anything else."""
    d = _col(data)
    arrays = F.from_json(F.concat(F.lit("["), d, F.lit(",[]]")), "array<array<string>>", _STRICT)
    one = F.get(_only_if(arrays, lambda x: F.size(F.get(x, F.lit(1))) == 0), F.lit(0))
    return F.when(_first_char(d) == "[", one)


def has_error_key(fields: Column) -> Column:
    """True when the object's fields have the key `error` (case-sensitive)."""
    return F.coalesce(F.exists(fields, lambda f: f["key"] == "error"), F.lit(False))


def error_text(fields: Column) -> Column:
    """The value of key `error` as text; of a repeated key, the last one."""
    return F.get(F.reverse(F.filter(fields, lambda f: f["key"] == "error")), F.lit(0))["value"]


def bar_struct(date: Column, prefix: str = "") -> Column:
    """A bar object as it is landed: text date, prices, `Adj Close`, volume."""
    return F.struct(
        F.date_format(date, "yyyy-MM-dd").alias("Date"),
        F.col(prefix + "Open").alias("Open"),
        F.col(prefix + "High").alias("High"),
        F.col(prefix + "Low").alias("Low"),
        F.col(prefix + "Close").alias("Close"),
        F.col(prefix + "Adj_Close").alias("Adj Close"),
        F.col(prefix + "Volume").alias("Volume"),
    )


def encode_bars(bars: Column) -> Column:
    """JSON text of an array of bar structs, keeping null fields as JSON null.

    NaN and infinities are written as the bare tokens `NaN`, `Infinity` and
    `-Infinity`, as the provider's serialiser writes them; Spark's writer
    quotes them, and a bar has no text field that could hold those words,
    so the quotes are removed.
    """
    text = F.to_json(bars, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'"(NaN|-?Infinity)"', "$1")


def sorted_bars(bars: Column) -> Column:
    """Bar structs ordered by their `yyyy-MM-dd` date (text order is date order)."""
    return F.array_sort(bars)


def error_envelope(message: Column) -> Column:
    """JSON text `{"error": message}`."""
    return F.to_json(F.struct(message.alias("error")))
