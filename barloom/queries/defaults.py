"""Default dates for the predefined queries."""

from datetime import date

# Date range of the bars to load: start inclusive, end exclusive.
LOAD_START = date(2024, 1, 1)
LOAD_END = date(2024, 12, 31)

# Start dates of the scheduled run's second and third deliveries.
DELIVERY_DAYS = (date(2024, 12, 21), date(2024, 12, 28))

# Train/test split: models are trained on earlier dates and evaluated on the rest.
MODEL_CUTOFF = date(2024, 7, 1)
