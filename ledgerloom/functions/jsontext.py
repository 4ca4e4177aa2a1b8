"""Strict JSON checks and record extraction as column expressions.

``from_json`` is lenient: it ignores trailing text and, by default, accepts
single quotes and NaN. Wrapping a body as ``[<body>,"<marker>"]`` and asking
for exactly two elements with the marker last makes it accept only one
complete, strict JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "allowUnquotedFieldNames": "false", "allowComments": "false",
          "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false"}

_MARK = "~ledgerloom-end~"

RECORD = "map<string,string>"
RECORDS = "array<map<string,string>>"


def is_strict_json(c, options: dict | None = None) -> Column:
    """True when the text is exactly one RFC 8259 JSON value (null text is false)."""
    opts = options or STRICT
    w = F.from_json(F.concat(F.lit("["), col_(c), F.lit(f',"{_MARK}"]')), "array<string>", opts)
    return F.coalesce((F.size(w) == 2) & (F.element_at(w, 2) == F.lit(_MARK)), F.lit(False))


def records_of(c) -> Column:
    """Array of records (key -> value text) of a JSON array of objects.

    Strings come back unquoted, numbers and booleans as JSON text, nested values
    as compact JSON and JSON null as null. Only meaningful after
    :func:`is_strict_json`.
    """
    return F.from_json(col_(c), RECORDS, STRICT)


def marked_records(body) -> Column:
    """The single parse behind :func:`parse_answer`."""
    return _marked_records(col_(body))


def _marked_records(body: Column) -> Column:
    """Parse ``[<inner>,{marker}]`` where inner is the body without its outer
    brackets: when the body is a strict array of objects, this one parse
    yields its records followed by the marker record."""
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    wrapped = F.concat(F.lit("["), inner, F.lit(f',{{"{_MARK}":"1"}}]'))
    return F.when(body.startswith("[") & body.endswith("]"), F.from_json(wrapped, RECORDS, STRICT))


def _fast_ok(marked: Column) -> Column:
    last = F.element_at(marked, -1)
    return F.coalesce((F.size(marked) >= 1) & (F.size(F.map_keys(last)) == 1) & last.getItem(_MARK).isNotNull()
                      & ~F.exists(marked, lambda r: r.isNull()), F.lit(False))


def _full_status(body: Column) -> Column:
    recs = records_of(body)
    return (F.when(~is_strict_json(body), "invalid_json")
            .when(~body.startswith("["), "not_array")
            .when(recs.isNull() | F.exists(recs, lambda r: r.isNull()), "not_objects")
            .otherwise("ok"))


def parse_answer(error, body, marked=None) -> Column:
    """struct<status, records> of a stored answer.

    status is call_error, invalid_json, not_array, not_objects or ok; records
    (array of key -> value-text maps) is set when ok. A strict array of
    objects is recognised and split into records by one parse (pass it in as
    ``marked``, from :func:`marked_records`, to share it); only answers failing
    that take the slower full classification.
    """
    b = col_(body)
    marked = _marked_records(b) if marked is None else col_(marked)
    ok = _fast_ok(marked)
    status = (F.when(col_(error).isNotNull(), "call_error").when(ok, "ok")
              .when(b == "[]", "ok").otherwise(_full_status(b)))
    recs = (F.when(col_(error).isNotNull(), F.lit(None).cast(RECORDS))
            .when(ok, F.slice(marked, 1, F.size(marked) - 1))
            .when(b == "[]", F.array().cast(RECORDS))
            .when(status == "ok", records_of(b)))
    return F.struct(status.alias("status"), recs.alias("records"))


def parse_status(error, body) -> Column:
    """Status of a stored answer: call_error, invalid_json, not_array, not_objects or ok."""
    return parse_answer(error, body)["status"]


def text_list(c) -> Column:
    """A JSON list value as array<string>; anything else gives null."""
    c = col_(c)
    return F.when(c.startswith("["), F.from_json(c, "array<string>", STRICT))


def text_record(c) -> Column:
    """A JSON object value as map<string,string>; anything else gives null."""
    c = col_(c)
    return F.when(c.startswith("{"), F.from_json(c, RECORD, STRICT))
