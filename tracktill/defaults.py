"""Default reporting parameters. Every report accepts overrides as arguments."""

from datetime import date

HOME_COUNTRY = "USA"

# The catalog database in which jobs publish their tables.
DATABASE = "music_store"

# Reports use a fixed as-of date instead of the system clock, so reruns are reproducible.
AS_OF = date(2020, 12, 30)

# Three business definitions of customer inactivity. The thresholds differ intentionally.
CHURN_MONTHS = 6
LAPSE_MONTHS = 3
INACTIVE_DAYS = 180

# A long-term customer first purchased before this date and has purchases spanning over two years.
TENURE_CUTOFF = date(2017, 12, 31)
LONG_TERM_DAYS = 730

# Minimum number of shared invoices for two artists to count as co-purchased.
MIN_SHARED_INVOICES = 10
