"""JSON encoding and decoding of event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.schema import EVENT_FIELDS, EVENT_SCHEMA

TEXT_FIELDS = [f.name for f in EVENT_SCHEMA.fields if f.dataType.typeName() == "string"]


def encode_event(*cols: Column | str) -> Column:
    """One JSON object of the given columns, NULL fields written out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


#: Marks the end of a value, as Spark's parser stops after the first one.
_END = "end_of_value"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(text: Column, fields: list[str]) -> Column:
    """The value and an end mark, as an array of two objects; anything but one JSON object gives less.

    Fields are variants, which keep the type of the JSON value, so no mistyped one spoils the rest.
    """
    row = T.StructType([T.StructField(name, T.VariantType()) for name in (*fields, _END)])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(row), _STRICT)


def _is_whole(parsed: Column) -> Column:
    """Whether ``_parsed`` found exactly one JSON object."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[_END].isNotNull(), F.lit(False))


def is_corrupt(text: Column) -> Column:
    """True when the text is NULL or not exactly one complete JSON object."""
    return ~_is_whole(_parsed(text, []))


def decode_events(df: DataFrame, keep: list | None = None, value: str = "value",
                  fields: list[str] | None = None) -> DataFrame:
    """The columns in ``keep``, the event fields decoded from a UTF-8 JSON value, and
    ``corrupt``.

    ``fields`` names the fields to decode, all ten by default.  A NULL value or anything
    but one complete JSON object gives them all NULL and corrupt true.  A key of the
    wrong type is NULL alone; unknown keys are ignored.  One strict parse decides both
    validity and fields, which are picked from it in a second projection.
    """
    keep = list(keep or [])
    names = [f for f in EVENT_FIELDS if fields is None or f in fields]
    staged = df.select(*keep, _parsed(F.col(value).cast("string"), names).alias("_event"))
    kept = [F.col(n) for n in staged.columns[:len(keep)]]
    whole, decoded = _is_whole(F.col("_event")), []
    for f in names:
        field = F.get("_event", F.lit(0))[f]
        kind, target = ("STRING", "string") if f in TEXT_FIELDS else ("BIGINT", "int")
        decoded.append(F.when(whole & (F.schema_of_variant(field) == kind), F.try_variant_get(field, "$", target)).alias(f))
    # The row leaves through a one-element inline: a later filter on a decoded field
    # (say, a usable eventid) then stays above the parser instead of being pushed
    # below it with the parser copied in, which would parse every value twice.
    return staged.select(F.inline(F.array(F.struct(*kept, *decoded, (~whole).alias("corrupt")))))
