"""Business constants of the order data set, gathered in one place.

The analysis window, the date after which the export is incomplete and the thresholds of the
detectors are parameters: every operator takes a ``Settings`` and never hard-codes a date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Orders purchased in [window_start, window_end) form the analysis window.
    window_start: dt.date = dt.date(2017, 1, 1)
    window_end: dt.date = dt.date(2018, 9, 1)
    # Days after this one are cut off by the export and are not complete.
    complete_until: dt.date = dt.date(2018, 8, 22)
    # Rolling detectors: previous-N-day baseline, z thresholds, quartile-fence width.
    rolling_window: int = 28
    z_flag: float = 3.0
    z_high: float = 4.0
    iqr_width: float = 3.0
    forest_trees: int = 200
    forest_sample: int = 256
    forest_contamination: float = 0.02
    seed: int = 42
    # KPI order used for ties (most extreme KPI goes to the first one).
    kpis: tuple = ("orders", "revenue", "aov", "late_delivery_rate", "avg_review_score")
    # Late-delivery model split date.
    split_date: dt.date = dt.date(2018, 5, 1)
    # First day of the revenue forecast; four weeks from it are complete.
    forecast_start: dt.date = dt.date(2018, 7, 26)
    # Allowed label values of the review-labelling service.
    themes: tuple = (
        "late_delivery", "not_received", "wrong_or_missing_item", "damaged_or_defective",
        "poor_quality", "seller_or_service", "positive", "other",
    )
    sentiments: tuple = ("positive", "neutral", "negative")
    summary_chars: int = 300
    label_batch_size: int = 50
    sample_quotas: dict = field(default_factory=lambda: {"low": 2000, "mid": 500, "high": 500})

    @property
    def last_window_day(self) -> dt.date:
        return self.window_end - dt.timedelta(days=1)


DEFAULT = Settings()
