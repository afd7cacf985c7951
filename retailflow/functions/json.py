"""JSON field extraction for feedback records.

Two readers exist on purpose:

* ``strict_json_fields`` follows RFC 8259 exactly: double quotes only, no
  trailing text, no NaN/Infinity, repeated keys keep the last value. It also
  reports each field's JSON type, which Spark's JSON functions do not expose
  faithfully (``from_json`` turns the number 12 into the string "12"). It is an
  Arrow-batched pandas UDF around the standard-library parser, one small call
  per record.
* ``lenient_json_fields`` is Spark's own ``from_json``: it accepts single
  quotes, returns non-string values as their JSON text and gives an all-NULL
  struct for anything unreadable. The landing stream uses it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Outcome of a strict parse.
OK, NOT_JSON, NOT_OBJECT = "ok", "not_json", "not_object"
# JSON type of one field of an object; "absent" when the key is missing.
ABSENT, NULL, STRING, OTHER = "absent", "null", "string", "other"


def strict_result_schema(fields: tuple[str, ...]) -> StructType:
    cols = [StructField("status", StringType())]
    for name in fields:
        cols.append(StructField(name, StringType()))
        cols.append(StructField(f"{name}_type", StringType()))
    return StructType(cols)


def strict_json_fields(text: Column, fields: tuple[str, ...], allow_bom: bool = False) -> Column:
    """Parse ``text`` as strict JSON and pull out ``fields``.

    Returns a struct with ``status`` ('ok', 'not_json', 'not_object'; NULL for
    NULL input) and, per field, its string value (NULL unless it is a JSON
    string) and ``<field>_type`` ('absent', 'null', 'string', 'other').
    With ``allow_bom`` one leading byte-order mark is ignored.
    """
    schema = strict_result_schema(fields)
    names = [f.name for f in schema.fields]
    width = len(names)
    status_ok, status_not_json, status_not_object = OK, NOT_JSON, NOT_OBJECT
    absent, null, string, other = ABSENT, NULL, STRING, OTHER

    # Everything the UDF needs is local, so it pickles by value and the
    # Python workers do not need this package installed.
    @F.pandas_udf(schema)
    def parse(texts: pd.Series) -> pd.DataFrame:
        import json as _json

        def reject_constant(name):
            raise ValueError(f"non-standard JSON constant {name}")

        def storable(text):
            # Lone surrogates from escapes cannot be stored as UTF-8; each
            # becomes U+FFFD, one code point, so lengths are unchanged.
            try:
                text.encode("utf-8")
                return text
            except UnicodeEncodeError:
                return "".join("\ufffd" if 0xD800 <= ord(ch) <= 0xDFFF else ch for ch in text)

        rows = []
        for raw in texts:
            if raw is None or (isinstance(raw, float) and raw != raw):
                rows.append([None] * width)
                continue
            body = raw[1:] if allow_bom and raw.startswith("\ufeff") else raw
            try:
                # Numbers only need to be recognised, and Python refuses to read very long integers.
                obj = _json.loads(body, parse_constant=reject_constant, parse_int=float)
            except (ValueError, RecursionError):
                rows.append([status_not_json] + [None] * (width - 1))
                continue
            if not isinstance(obj, dict):
                rows.append([status_not_object] + [None] * (width - 1))
                continue
            row = [status_ok]
            for name in fields:
                if name not in obj:
                    row += [None, absent]
                    continue
                value = obj[name]
                if value is None:
                    row += [None, null]
                elif isinstance(value, str):
                    row += [storable(value), string]
                else:
                    row += [None, other]
            rows.append(row)
        return pd.DataFrame(rows, columns=names, dtype=object)

    # Declared non-deterministic only so the optimizer neither copies the
    # call into pushed-down filters nor inlines it into several projections:
    # the parse then runs exactly once per row. Its output is deterministic,
    # so a retried task produces the same rows.
    return parse.asNondeterministic()(text)


LANDING_FIELDS = ("username", "campaign_id", "comment", "feedback_date")


def lenient_json_fields(text: Column, fields: tuple[str, ...] = LANDING_FIELDS) -> Column:
    """The fields of the JSON object that a text begins with, by Spark's permissive
    ``from_json``, each as a string.

    White space may come before the object, and anything after it is ignored. Without
    one complete object all fields are NULL.
    """
    return F.from_json(text, StructType([StructField(name, StringType()) for name in fields]))
