"""JSON access through Spark's Variant type.

Variant keeps decimals exact (``12345678901234567890.123456789`` survives a
round trip), parses each record once, and lets later steps pull fields
without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Parse JSON text into a Variant; malformed text gives NULL."""
    return F.try_parse_json(text)


def sealed(text: Column | str) -> Column:
    """Parse ``text`` with its hash after it, so that ``unsealed`` can tell whether all of it was read.

    The parser stops where the first value ends and accepts anything behind it.  Keep the result in a
    column of its own: ``unsealed`` refers to it twice.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), F.xxhash64(t).cast("string"), F.lit("]")))


def unsealed(v: Column | str, text: Column | str) -> Column:
    """The Variant that makes up the whole ``text``; NULL if text follows it."""
    return F.when(get(v, "$[1]", "bigint") == F.xxhash64(text), get(v, "$[0]"))


def get(v: Column | str, path: str, type_: str = "variant") -> Column:
    """Field at ``path`` cast to ``type_``; missing or uncastable gives NULL."""
    return F.try_variant_get(v, path, type_)


def as_object(v: Column | str) -> Column:
    """The Variant as ``map<string,variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column | str) -> Column:
    """True when the Variant is a JSON object (a cast to an empty struct succeeds)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def json_kind(v: Column | str) -> Column:
    """The Variant's type name, e.g. ``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``."""
    return F.schema_of_variant(v)


def is_text(v: Column | str) -> Column:
    return F.coalesce(json_kind(v) == F.lit("STRING"), F.lit(False))


def to_text(v: Column | str) -> Column:
    """Render a Variant back to JSON text."""
    return F.to_json(v)


def key_json(image_map: Column | str, key_columns: Column | str) -> Column:
    """JSON array of the image's values for ``key_columns``, in key order.

    Returns NULL for tables without a key (null or empty key list).
    """
    pk = F.col(key_columns) if isinstance(key_columns, str) else key_columns
    m = F.col(image_map) if isinstance(image_map, str) else image_map
    values = F.transform(pk, lambda k: F.try_element_at(m, k))
    return F.when(F.size(pk) > 0, F.to_json(values))
