"""Defaults of the pipeline: literals the business rules are written with."""

from __future__ import annotations

import datetime as _dt

# Stock codes that book charges, fees or donations rather than products.
EXCLUDED_CODES = ("POST", "DOT", "M", "BANK CHARGES", "CRUK", "PADS", "AMAZONFEE")

# An invoice number starting with this prefix is a cancellation.
CANCELLATION_PREFIX = "C"

# Date the recency of every customer is measured to (the last sale of the data).
AS_OF = _dt.date(2011, 12, 9)

# Bounds of the generated calendar dimension, both inclusive.
CALENDAR_START = _dt.date(2009, 12, 1)
CALENDAR_END = _dt.date(2011, 12, 31)

# Months that count as the holiday season.
HOLIDAY_MONTHS = (11, 12)

# Number of score buckets of the RFM ranking.
RFM_TILES = 5

# Segment rules: (rule_no, label, r_min, r_max, f_min, f_max, m_min, m_max),
# bounds inclusive, None for no bound; the first matching rule wins.
SEGMENT_RULES = (
    (1, "Champions", 4, None, 4, None, 4, None),
    (2, "Loyal Customers", 3, None, 4, None, 4, None),
    (3, "New Customers", 4, None, None, 2, None, None),
    (4, "Potential Loyalists", 3, None, 2, None, 3, None),
    (5, "At Risk", None, 2, 4, None, 4, None),
    (6, "Cant Lose Them", None, 2, 3, None, None, None),
    (7, "Lost", None, 2, None, 2, None, 2),
    (8, "Need Attention", 3, 3, None, None, None, None),
    (9, "Other", None, None, None, None, None, None),
)

# Layer names of the materialised tables.
RAW_LAYER = "raw"
STAGING_LAYER = "staging"
ANALYTICS_LAYER = "analytics"
