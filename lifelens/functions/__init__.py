"""Column expressions: dates, text, rules and classifiers."""

from .dates import (anniversary, calendar_month_diff, days_between, elapsed, epoch_to_timestamp, month_end, month_start,
                    period_key, period_year, to_local_time, whole_months, whole_years, year_start)
from .rules import (band, band_labels, benefit_mix, classify_keywords, classify_tokens, first_match, product_category, recode,
                    row_extreme)

__all__ = [name for name in dir() if not name.startswith("_")]
