"""Current record per key: the top row of each group under a descending order.

Implemented as a grouped ``max`` over a struct that leads with the ordering
columns.  Struct comparison puts NULL below any value, so the maximum is the
row that is greatest at each step with NULLs last; ids compare as binary text
(``e9`` outranks ``e10``).  Unlike a ranking window, the aggregate combines
map-side, so a group holding a large share of the rows (all NULL keys, say)
never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Top row per ``keys`` by ``order`` descending, NULLs last at each step.

    NULL keys form their own groups.  Returns ``keys`` then ``columns``.
    """
    payload = [c for c in columns if c not in keys]
    version = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    top = df.groupBy(*keys).agg(F.max(version).alias("_v"))
    return top.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])


def latest_enrollment(enrollments: DataFrame) -> DataFrame:
    """Current enrollment per (patient, program code): newest status time, then receipt, then id."""
    return latest_per_key(
        enrollments,
        ["patient_id", "program_code"],
        [F.col("status_updated_at"), F.col("received_at"), F.col("enrollment_id")],
        [
            "enrollment_id",
            "customer_id",
            "provider_id",
            "program_id",
            "enrollment_status",
            "received_at",
            "status_updated_at",
        ],
    )


def latest_consent(consents: DataFrame) -> DataFrame:
    """Current consent per (patient, program code): newest completion (else request), then id."""
    return latest_per_key(
        consents,
        ["patient_id", "program_code"],
        [F.coalesce(F.col("completed_at"), F.col("requested_at")), F.col("consent_id")],
        ["consent_id", "enrollment_id", "consent_status", "consent_method", "requested_at", "completed_at"],
    )


def latest_device_order(orders: DataFrame) -> DataFrame:
    """Current device order per (patient, program code): newest status time, then order time, then id."""
    return latest_per_key(
        orders,
        ["patient_id", "program_code"],
        [F.col("status_updated_at"), F.col("ordered_at"), F.col("device_order_id")],
        ["device_order_id", "enrollment_id", "device_type", "order_status", "ordered_at", "status_updated_at"],
    )
