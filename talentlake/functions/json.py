"""JSON field access for the nested bronze columns.

Nested values arrive as JSON text.  Each text is parsed once into a
``VARIANT`` with ``try_parse_json`` (strict: truncated text, ``NaN`` and
empty strings give NULL) and individual fields are read from the variant, so
several fields of one object cost a single parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest decimal that still keeps 18 fractional digits; enough integer digits
# to recognise values outside the 32-bit range before the final cast.
_NUMBER_TYPE = "decimal(38,18)"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL for NULL or unparseable text.

    The parser stops after the first value, so the text is read as the first of
    two elements of an array: anything that follows its value moves or
    breaks the second one, the text's digest.
    """
    mark = F.md5(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))

    def first(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    return once(pair, first)


def json_type(value: Column) -> Column:
    """Upper-case variant type name (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BOOLEAN``, ``VOID`` for JSON null); NULL for a missing value."""
    return F.schema_of_variant(value)


def field(parsed: Column, path: str) -> Column:
    """The variant at ``path`` (``$.name``); NULL when the path is missing."""
    return F.try_variant_get(parsed, path, "variant")


def json_str(parsed: Column, path: str) -> Column:
    """Unquoted text of the value at ``path``: strings as they are, numbers and
    booleans as written, objects and arrays as JSON text; NULL for a missing
    key or JSON null."""
    return F.try_variant_get(parsed, path, "string")


def to_int_rounded(text: Column) -> Column:
    """Numeric text to a 32-bit integer, rounded half away from zero.

    NULL when the text is not a number or the rounded value is outside the
    signed 32-bit range.  ``round`` on a decimal rounds half up (away from
    zero), and ``try_cast`` turns overflow into NULL.
    """
    return F.round(text.try_cast(_NUMBER_TYPE), 0).try_cast("int")


def json_int(parsed: Column, path: str) -> Column:
    """A JSON number, or numeric JSON text, at ``path`` as a rounded 32-bit
    integer (see :func:`to_int_rounded`)."""
    return to_int_rounded(json_str(parsed, path))


def json_bool(parsed: Column, path: str) -> Column:
    """JSON ``true``/``false`` at ``path``; NULL for anything else, including
    the strings ``"true"`` and ``"false"``."""
    value = field(parsed, path)
    return F.when(json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def is_object(value: Column) -> Column:
    """True when the variant is a JSON object (NULL-safe: NULL gives false)."""
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))
