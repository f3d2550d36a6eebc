"""Reading document fields from Extended-JSON text.

Documents are kept as JSON text.  Staging reads only the top-level fields it
needs with one ``from_json`` whose leaves are all strings: a missing field or a
JSON null gives NULL, a scalar gives its text and a nested object (such as a
``{"$date": ...}`` wrapper) gives its JSON text, which the helpers below read.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.functions.temporal import USUAL_TIMESTAMP, parse_iso_timestamp

_DATE_WRAPPER = T.StructType([T.StructField("$date", T.StringType())])
_NUMBER_LONG = T.StructType([T.StructField("$numberLong", T.StringType())])

# Text PostgreSQL-style boolean input accepts for document flags.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0")


def json_fields(doc: Column, fields: Sequence[str]) -> Column:
    """Struct of the named top-level fields of a JSON object, each as text.

    Duplicate keys keep the last value; nested values keep their JSON text.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(doc, schema)


def extended_json_timestamp(field_text: Column) -> Column:
    """UTC timestamp from an Extended-JSON date field's text.

    ``{"$date": "<ISO text>"}`` parses the text; ``{"$date": {"$numberLong":
    "<ms>"}}`` is epoch milliseconds.  A bare string, a number or any other
    shape gives NULL.  The usual form is cut out of its wrapper; only others
    are parsed as JSON.
    """
    usual = field_text.rlike(rf'^\{{"\$date":"{USUAL_TIMESTAMP}"\}}\z')
    cut = F.substring(field_text, F.lit(11), F.length(field_text) - 12)
    inner = F.from_json(field_text, _DATE_WRAPPER)["$date"]
    millis = F.from_json(inner, _NUMBER_LONG)["$numberLong"]
    is_object = F.ltrim(field_text).startswith("{")
    from_text = parse_iso_timestamp(inner)
    from_millis = F.timestamp_millis(millis.try_cast("bigint"))
    return F.when(usual, cut.try_cast("timestamp")).when(
        is_object,
        F.when(F.ltrim(inner).startswith("{"), from_millis).otherwise(from_text),
    )


def json_boolean(field_text: Column) -> Column:
    """Boolean from a JSON ``true``/``false`` or boolean-like text; otherwise NULL."""
    norm = F.lower(F.trim(field_text))
    return F.when(norm.isin(*TRUE_WORDS), F.lit(True)).when(norm.isin(*FALSE_WORDS), F.lit(False))


def json_integer(field_text: Column) -> Column:
    """Integer from a JSON number or a numeric string (``"15"``); otherwise NULL."""
    return F.trim(field_text).try_cast("int")
