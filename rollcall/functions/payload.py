"""Decoding of notification payloads with Spark's VARIANT type.

A payload is usable when it is exactly one JSON object.  Its top-level
``attachments`` must be an array (or absent / null); each element
contributes its ``text`` when that is a JSON string.  Parsing into a
VARIANT keeps the JSON types, so a numeric or nested ``text`` is told
apart from a string one, which a schema-driven ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Insignificant white space around a JSON document.
JSON_WS = " \t\n\r"

REASON_SYNTAX = "syntax"
REASON_NOT_OBJECT = "not_object"
REASON_ATTACHMENTS = "attachments_not_array"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(raw) -> Column:
    """``[payload, mark]`` as a VARIANT, null when that is not valid JSON.

    The parser stops after the first value and ignores what follows.  The mark,
    a hash of the payload, must come out as the second and last element, which
    shows that the payload was exactly one value.
    """
    raw = _col(raw)
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def payload_shape(raw, parsed) -> dict[str, Column]:
    """Columns describing the top level of a payload, from :func:`parse`.

    Returns ``valid`` (one complete JSON value), ``is_object``, ``as_array``
    (the top-level ``attachments`` as an array of VARIANTs, null when it is not
    an array) and ``bad_attachments`` (that member is there, but neither an
    array nor null).
    """
    raw, v = _col(raw), _col(parsed)
    alone = (F.variant_get(v, "$[2]", "variant").isNull()
             & (F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(raw)))
    valid = F.coalesce(alone, F.lit(False))
    attachments = F.variant_get(v, "$[0].attachments", "variant")
    as_array = F.try_variant_get(v, "$[0].attachments", "array<variant>")
    return {
        "valid": valid,
        "is_object": valid & F.ltrim(raw, F.lit(JSON_WS)).startswith("{"),
        "as_array": as_array,
        "bad_attachments": as_array.isNull() & attachments.isNotNull() & ~F.is_variant_null(attachments),
    }


def failure_reason(valid, is_object, bad_attachments) -> Column:
    """Why a payload is malformed, or null when it is usable."""
    return (F.when(~_col(valid), F.lit(REASON_SYNTAX))
            .when(~_col(is_object), F.lit(REASON_NOT_OBJECT))
            .when(_col(bad_attachments), F.lit(REASON_ATTACHMENTS)))


def string_member(parsed, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    v = _col(parsed)
    return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING", F.variant_get(v, path, "string"))


def attachment_texts(as_array) -> Column:
    """The ``text`` of each attachment when it is a JSON string, else null."""
    return F.transform(_col(as_array), lambda element: string_member(element, "$.text"))
