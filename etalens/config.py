"""Business rules of the delivery-ETA analysis, in one place.

Every threshold, hour set, band edge and label that a report depends on is
defined here once, so that a report and its tests can never disagree about a
constant.  The values are the analysis' published definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

# Peak hours as stored in the cleaned table's is_peak flag and the
# warehouse's is_peak_hour flag.
PEAK_HOURS_STORED = (1, 2, 3, 4, 19, 20)

# Peak hours as documented for the business (lunch 11-13, dinner 18-21);
# used by the hourly accuracy report and the peak-share report.
PEAK_HOURS_DOCUMENTED = (11, 12, 13, 18, 19, 20, 21)

# Service levels, in minutes.
ON_TIME_TOLERANCE_MIN = 10.0
BREACH_THRESHOLD_MIN = 15.0

# Durations kept by cleaning, in minutes, both ends included.
MIN_DURATION_MIN = 5.0
MAX_DURATION_MIN = 120.0

# Added to the on-shift count when the cleaned utilisation is computed.
UTILIZATION_EPS = 0.001

# Text that marks a missing store category, and what replaces it.
CATEGORY_SENTINEL = "NA"
CATEGORY_FILL = "Unknown"

# Order value bands on subtotal in cents, right-closed: (lo, hi] -> label.
ORDER_VALUE_EDGES = (0, 1000, 2500, 5000, 10000, 999999)
ORDER_VALUE_LABELS = ("<$10", "$10-25", "$25-50", "$50-100", "$100+")

# Order load bands on outstanding orders, right-closed: (lo, hi] -> label.
ORDER_LOAD_EDGES = (-1, 5, 10, 20, 40, 9999)
ORDER_LOAD_LABELS = (
    "Low (1-5)",
    "Medium (6-10)",
    "High (11-20)",
    "Very High (21-40)",
    "Critical (40+)",
)

# Inclusive load ranges of the notebook's SQL report; anything else is the default.
NOTEBOOK_LOAD_RANGES = (
    (0, 5, "1-Low"),
    (6, 10, "2-Medium"),
    (11, 20, "3-High"),
    (21, 40, "4-VeryHigh"),
)
NOTEBOOK_LOAD_DEFAULT = "5-Critical"

# Warehouse load buckets on outstanding orders: first "x < bound" that holds.
WAREHOUSE_LOAD_BOUNDS = (5, 10, 20, 30)
WAREHOUSE_LOAD_LABELS = (
    "0–4   (Low Load)",
    "5–9   (Medium)",
    "10–19 (High)",
    "20–29 (Very High)",
    "30+   (Overloaded)",
)

# Warehouse courier-utilisation buckets on busy / on-shift: first "x < bound" that holds.
UTILIZATION_BOUNDS = (0.25, 0.50, 0.75, 1.00)
UTILIZATION_LABELS = (
    "0–25%  (Low)",
    "25–50% (Moderate)",
    "50–75% (High)",
    "75–100% (Critical)",
    "100%+  (Overloaded)",
)

# A store is an SLA outlier when it has at least this many orders and its
# breach rate lies this many binomial standard errors above its market's.
SLA_OUTLIER_MIN_ORDERS = 20
SLA_OUTLIER_MIN_Z = 3.0

# Open orders of a market above which couriers are moved there.
OVERLOAD_LIMIT = 40.0
# Scores that differ relatively by no more than this are equal.
EQUAL_SCORES = 1e-9

# Order channel names by protocol code; other codes are "Unknown".
PROTOCOL_NAMES = {
    1: "Direct App",
    2: "Merchant POS",
    3: "Email/Fax",
    4: "Phone",
    5: "Tablet",
}
PROTOCOL_UNKNOWN = "Unknown"

# Weekday names, Monday first (index 1..7).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Phase labels of the two chronological splits.
MIDPOINT_PHASES = ("Pre-Optimization", "Post-Optimization")
FRACTION_PHASES = ("Before Optimization", "After Optimization")


@dataclass(frozen=True)
class EtaModelParams:
    """A candidate ETA rule: estimate x scale + bias + sd x z, clipped."""

    scale: float = 2.8
    before_bias: float = 3.0
    before_sd: float = 10.0
    after_bias: float = 1.0
    after_sd: float = 7.2
    seed: int = 42
    clip_lo: float = 5.0
    clip_hi: float = 120.0
    split_fraction: float = 0.6
