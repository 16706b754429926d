"""Content identity of raw JSON documents.

Two payloads hold the same content when they parse to equal JSON values: key
order, white space and escaping do not matter, and numbers compare by value.
The canonical text is Spark's own rendering of the parsed VARIANT, which sorts
object keys at every level and prints decimals without trailing zeros, so the
whole computation stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from orderlake.functions.columns import col


def parsed_variant(data: str | Column) -> Column:
    """The payload parsed as a VARIANT, NULL when it is not well-formed JSON."""
    return F.try_parse_json(col(data))


def is_json_object(data: str | Column) -> Column:
    """True when the text is exactly one JSON object (``{}`` included).

    ``try_parse_json`` stops after the first complete value, so the text is
    parsed inside an array and inside an object: anything before or after the
    one object breaks at least one of the two.
    """
    data = col(data)
    listed = F.try_parse_json(F.concat(F.lit("["), data, F.lit("]")))
    named = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"x":'), data, F.lit("}"))), "$.x", "variant")
    return F.coalesce(listed.isNotNull() & F.schema_of_variant(named).startswith("OBJECT"), F.lit(False))


# A string, or a whole number written with a zero fraction.
_STRING_OR_WHOLE = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9]+)\.0?(?=[,}\]]|$)'


# One string, one number, or whatever stands between them.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
_EXPONENT = r"[0-9]E-?[0-9]"


def _written_out(number: Column) -> Column:
    """``1.25E7`` as ``12500000``; numbers that no decimal type can hold stay as they are."""
    small = number.contains("E-")
    plain = F.coalesce(
        F.when(small, number.try_cast("decimal(38,38)").cast("string")),
        F.when(~small, number.try_cast("decimal(38,9)").cast("string")),
        F.when(~small, number.try_cast("decimal(38,0)").cast("string")),
    )
    return F.coalesce(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), number)


def canonical_text(value: Column) -> Column:
    """Canonical text of a VARIANT: sorted keys, no spaces, numbers by value.

    Numbers in exponent form are doubles, which print a zero fraction or, from
    ten million on and below a thousandth, an exponent; both are undone, so
    ``1e2`` equals ``100`` and ``2.5e7`` equals ``25000000``.
    """
    text = F.to_json(value)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    number = lambda t: F.when(t.rlike("^-?[0-9].*E"), _written_out(t)).otherwise(t)
    text = F.when(text.rlike(_EXPONENT), F.array_join(F.transform(tokens, number), "")).otherwise(text)
    return F.regexp_replace(text, _STRING_OR_WHOLE, "$1$2")


def canonical_json(data: str | Column) -> Column:
    """Canonical text of a JSON payload, NULL when it is not well-formed JSON."""
    return canonical_text(parsed_variant(data))


def content_md5(data: str | Column) -> Column:
    """32-character lower-case hex MD5 of the canonical JSON text."""
    return F.md5(canonical_json(data))


def struct_content_md5(*cols: str | Column) -> Column:
    """MD5 of typed document columns rendered as one JSON object."""
    return F.md5(F.to_json(F.struct(*[col(c) for c in cols])))


def typed_json(value: Column, kind: DataType) -> Column:
    """A VARIANT as ``kind``; values of another JSON type become NULL at every level.

    Only lists of plain text take objects too, as their JSON text.
    """
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, StringType):
            return F.try_variant_get(value, "$", "array<string>")
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: typed_json(v, kind.elementType))
    json_type = F.schema_of_variant(value)
    if isinstance(kind, StructType):
        fields = [typed_json(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(json_type.startswith("OBJECT"), F.struct(*fields))
    accepted = json_type == "STRING" if isinstance(kind, StringType) else json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(accepted, F.try_variant_get(value, "$", kind.simpleString()))
