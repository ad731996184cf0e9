"""Display labels for damage reason codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

# Legacy labels apply to transactions booked before the reason codes were reassigned.
CODES_REASSIGNED_ON = date(2021, 1, 4)
LEGACY_LABELS = {
    "11": "Arrived Wet-unsaleable *",
    "12": "Infested/Pests *",
    "13": "DMG TRL/SKID",
    "14": "REWORK REQD",
    "15": "MISS/INCOMP",
    "16": "RIP/TEAR/DENT",
    "17": "EXPIRY/DATE",
}


def damage_label(booking_date: Column, code: Column, description: Column) -> Column:
    """Return the legacy label if one applied on the booking date, else the current description."""
    label_map = map_from_arrays(
        lit(list(LEGACY_LABELS)), lit(list(LEGACY_LABELS.values()))
    )
    legacy_label = when(
        booking_date < CODES_REASSIGNED_ON, try_element_at(label_map, code)
    )
    return coalesce(legacy_label, description)
