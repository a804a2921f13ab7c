"""JSON text: whether it is one object, and text fields as they were written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object; a key may repeat in it."""
    # A text that closes one of the brackets early leaves the other one broken.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    nested = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & alone & nested, F.lit(False))


def variant_fields(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    """``schema`` with the fields ``names`` read as variants, for :func:`field_text`."""
    return T.StructType([T.StructField(f.name, T.VariantType() if f.name in names else f.dataType) for f in schema])


def field_text(field: Column, source: Column, name: str) -> Column:
    """A variant field of ``source`` as text: a string, or a number's digits as
    written; null for every other kind.  Of a repeated key, the last one counts."""
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    written = F.regexp_extract_all(source, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    digits = F.try_element_at(F.filter(written, lambda d: d.try_cast("double") == text.try_cast("double")), F.lit(-1))
    return (F.when(kind.isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT"), text)
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.coalesce(digits, text)))
