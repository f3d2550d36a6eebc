"""Column functions shared by every layer.

Each function takes and returns a :class:`pyspark.sql.Column` built only from
Spark built-ins, so every expression stays inside whole-stage code generation.
"""

from careledger.functions.text import clean_code, clean_text, rstrip_spaces
from careledger.functions.temporal import (
    cutoff_for,
    month_start,
    parse_iso_date,
    parse_iso_timestamp,
)
from careledger.functions.json_values import (
    extended_json_timestamp,
    json_boolean,
    json_fields,
    json_integer,
)
from careledger.functions.values import (
    distinct_numbers,
    ratio,
    strict_boolean,
    surrogate_key,
    typed_decimal,
)

__all__ = [
    "clean_code",
    "clean_text",
    "rstrip_spaces",
    "cutoff_for",
    "month_start",
    "parse_iso_date",
    "parse_iso_timestamp",
    "extended_json_timestamp",
    "json_boolean",
    "json_fields",
    "json_integer",
    "distinct_numbers",
    "ratio",
    "strict_boolean",
    "surrogate_key",
    "typed_decimal",
]
