"""Column type mapping from source (MySQL) types to target types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source typeName -> target column type.  L is the declared length (1 when
# absent) and S the declared scale (2 when absent); VARCHAR length triples
# because the target counts bytes of UTF-8 text.  Any other type maps to
# STRING.
TARGET_TYPES = {
    "INT": "INT(L)",
    "INT UNSIGNED": "INT(L)",
    "TINYINT": "TINYINT(L)",
    "VARCHAR": "VARCHAR(3L)",
    "BIGINT": "BIGINT(L)",
    "TINYTEXT": "TINYTEXT",
    "TEXT": "STRING",
    "MEDIUMTEXT": "STRING",
    "LONGTEXT": "STRING",
    "DECIMAL": "DECIMAL(L,S)",
    "ENUM": "TINYINT",
    "MEDIUMINT": "INT",
    "SMALLINT": "SMALLINT",
}
OTHER_TYPE = "STRING"


def _render(template: str, length: Column, scale: Column) -> Column:
    if template == "VARCHAR(3L)":
        return F.format_string("VARCHAR(%d)", length * 3)
    if template == "DECIMAL(L,S)":
        return F.format_string("DECIMAL(%d,%d)", length, scale)
    if template.endswith("(L)"):
        return F.format_string(template.replace("(L)", "(%d)"), length)
    return F.lit(template)


def target_type(type_name: Column, length: Column, scale: Column) -> Column:
    """Target type text for a source column (typeName matched exactly)."""
    ln = F.coalesce(length, F.lit(1))
    sc = F.coalesce(scale, F.lit(2))
    expr = None
    for name, template in TARGET_TYPES.items():
        rendered = _render(template, ln, sc)
        expr = F.when(type_name == name, rendered) if expr is None else expr.when(type_name == name, rendered)
    return expr.otherwise(F.lit(OTHER_TYPE))


def column_target_type(col: Column) -> Column:
    """``target_type`` for a ``struct<name,typeName,length,scale>`` column description."""
    return target_type(col["typeName"], col["length"], col["scale"])
