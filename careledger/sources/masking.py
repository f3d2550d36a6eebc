"""A copy of the raw tables for use outside production.

Only the fields that staging reads are copied, so names, birth dates, phones
and free text stay behind.  Patient ids become tokens; equal ids have equal
tokens in every source, so the copy still joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.latest import latest_per_key
from careledger.operators.staging import DOCUMENT_FIELDS
from careledger.sources.feeds import FEEDS

PATIENT_FIELDS = ("patient_id", "patient_external_id")
FEED_FIELDS = {
    "vob_files": ["vob_id", "patient_id", "customer_id", "payer_name", "coverage_status", "verified_on", "program", "estimated_copay"],
    "billing_exports": ["export_id", "patient_id", "customer_id", "patient_month", "program", "billable_candidate", "amount", "currency", "exported_at"],
    "customer_roster_upload": ["roster_record_id", "customer_id", "patient_id", "provider_id", "state", "program_interest", "uploaded_at"],
}
ALLOWED = DOCUMENT_FIELDS | FEED_FIELDS


def token(value: Column, prefix: str = "nonprod:") -> Column:
    """The SHA-256 of ``prefix`` and an id; spaces around the id stay, and so does an id without other characters."""
    inner = F.trim(value)
    spaces = lambda length: F.repeat(F.lit(" "), length)
    before, after = F.length(value) - F.length(F.ltrim(value)), F.length(value) - F.length(F.rtrim(value))
    return F.when(inner == "", value).otherwise(F.concat(spaces(before), F.sha2(F.concat(F.lit(prefix), inner).cast("binary"), 256), spaces(after)))


def _is_allowed(source: Column, name: Column) -> Column:
    """Whether a source keeps a field: one lookup in a set of all pairs, however many fields there are."""
    return F.concat(source, F.lit("/"), name).isin(*[f"{known}/{field}" for known, fields in ALLOWED.items() for field in fields])


def _allowed(source: Column) -> Column:
    return F.coalesce(*[F.when(source == name, F.array(*map(F.lit, fields))) for name, fields in ALLOWED.items()])


def _masked_id(value: Column) -> Column:
    """The token of an id, or NULL if the value is no text; the text is read once, not for each use in :func:`token`."""
    texts = F.array(F.try_variant_get(value, "$", "string"))
    return F.get(F.transform(texts, lambda text: token(text).cast("variant")), F.lit(0))


def masked_documents(raw: DataFrame) -> DataFrame:
    """Every raw document with the allowed fields only, as ``source, record_id, content``; other values stay as they are."""
    fields = F.from_json("raw_doc", "map<string, variant>")
    kept = F.map_filter(fields, lambda name, _: _is_allowed(F.col("source_collection"), name))
    masked = F.transform_values(kept, lambda name, value: F.when(name.isin(*PATIENT_FIELDS), F.coalesce(_masked_id(value), value)).otherwise(value))
    record_id = F.when(F.col("source_collection") == "patients", token(F.col("source_id"))).otherwise(F.col("source_id"))
    return raw.select(F.col("source_collection").alias("source"), record_id.alias("record_id"), F.to_json(masked).alias("content"))


def masked_records(records: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """The record behind each row of the raw feed tables, as it was sent, with the allowed fields only."""
    parts = []
    for spec in FEEDS:
        loaded = records[spec.name].join(outcomes.where((F.col("feed") == spec.name) & (F.col("status") == "LOADED")).select("file_name"), "file_name", "left_semi")
        current = latest_per_key(loaded, [spec.key], [F.col("file_name"), F.col("row_number")], FEED_FIELDS[spec.name])
        fields = [token(F.col(c)).alias(c) if c in PATIENT_FIELDS else F.col(c) for c in FEED_FIELDS[spec.name]]
        parts.append(current.select(F.lit(spec.name).alias("source"), F.col(spec.key).alias("record_id"), F.to_json(F.struct(*fields)).alias("content")))
    return reduce(DataFrame.unionByName, parts)


def check_fields(copy: DataFrame) -> None:
    """Fail if a masked copy holds a field that it must not have."""
    other = F.array_except(F.json_object_keys("content"), _allowed(F.col("source")))
    # An aggregate reads all files at once; looking for a first row would read them in growing steps.
    found = copy.select("source", F.explode(other).alias("field")).agg(F.min("source").alias("source"), F.min_by("field", "source").alias("field")).first()
    if found.source is not None:
        raise RuntimeError(f"The masked copy of {found.source} holds the field {found.field}")
