"""Thresholds and defaults shared by the audit jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Audit parameters.

    absolute_low/high: physically plausible range (degrees Celsius).
    normal_low/high: usual range; values outside it are unusual but possible.
    zscore: threshold in standard deviations.
    iqr_k: interquartile fence multiplier.
    expected_minutes: the sampling interval a station is expected to keep.
    gap_hours: a pause longer than this is a gap.
    near_duplicate_minutes: equal values closer than this are a double send.
    max_interval_minutes: longest interval counted as regular cadence.
    """

    absolute_low: float = 0.0
    absolute_high: float = 40.0
    normal_low: float = 5.0
    normal_high: float = 35.0
    zscore: float = 3.0
    iqr_k: float = 1.5
    expected_minutes: float = 60.0
    gap_hours: float = 3.0
    near_duplicate_minutes: float = 1.0
    max_interval_minutes: float = 180.0
