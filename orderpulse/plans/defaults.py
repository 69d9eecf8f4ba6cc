"""Default dates and thresholds for the jobs. Callers can override them."""

import datetime as dt

# As-of date for reports: the end of the last business year. Never the system clock, so reruns are reproducible.
REPORTING_DATE = dt.date(2024, 12, 31)

# Ratings on or after this UTC date are the ground truth for evaluating the lists served during the summer.
SERVED_LISTS_EVAL_START = dt.date(2024, 9, 1)

# As-of date at which the backtest recomputes the churn label.
CHURN_BACKTEST_DATE = dt.date(2024, 8, 31)

# Rating models are trained on the ratings before this UTC date.
RATINGS_HOLDOUT_START = dt.date(2024, 7, 1)

# The reorder model uses invoice lines up to this date.
REORDER_CUTOFF = dt.date(2024, 9, 30)

# Panel models score the months from this date onward. The cancellation label has a two-month lookahead,
# so the churn model's training period ends a quarter earlier.
PANEL_SCORING_START = dt.date(2021, 1, 1)
CHURN_LABELS_END = dt.date(2020, 9, 30)

# UTC dates on which a new load of posted lines starts.
LOAD_BOUNDARIES = (dt.date(2024, 11, 1), dt.date(2024, 12, 1))
