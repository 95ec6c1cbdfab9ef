"""Platt scaling: calibrate model margins to match the observed purchase rates (Platt, 1999)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, least, lit

from clickmill.ml.encoding import LABEL_COLUMN

_STEPS = 1_000
_MARGIN_DECIMALS = 4
# Log odds are clipped to this magnitude so that probabilities never round to 0 or 1.
_MAX_LOG_ODDS = 30.0


class Calibration(NamedTuple):
    """Platt scaling parameters. The log odds of a purchase are ``slope * margin + intercept``."""

    slope: float = 2.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, scored_df: DataFrame, margin: Column) -> "Calibration":
        """Fit the slope and intercept by minimising log loss.

        Margins are small and rounded, so only a few aggregated counts are collected to the driver.
        """
        # Decimal rounding is slow, so aggregate first and round once per distinct margin instead of per row.
        margin_counts = scored_df.groupBy(margin.alias("margin")).agg(
            count("*").alias("rows"), F.sum(LABEL_COLUMN).alias("purchases")
        )
        binned_counts = margin_counts.groupBy(F.round("margin", _MARGIN_DECIMALS)).agg(
            F.sum("rows"), F.sum("purchases")
        )
        margins, row_counts, purchase_counts = np.array(
            sorted(binned_counts.collect()), float
        ).T
        mean_margin = np.average(margins, weights=row_counts)
        base_rate = purchase_counts.sum() / row_counts.sum()
        margins = margins - mean_margin
        sum_of_squares = max((row_counts * margins**2).sum(), 1e-9)
        slope = 0.0
        intercept = np.log(base_rate / (1 - base_rate))
        # The second derivative of the loss is at most 1/4 per row, so these gradient steps cannot overshoot
        # or do worse than the intercept-only model.
        for _ in range(_STEPS):
            residuals = (
                purchase_counts
                - row_counts * (1 + np.tanh((slope * margins + intercept) / 2)) / 2
            )
            slope += 4 * (residuals * margins).sum() / sum_of_squares
            intercept += 4 * residuals.sum() / row_counts.sum()
        return cls(float(slope), float(intercept - slope * mean_margin))

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability, strictly between 0 and 1."""
        log_odds = least(margin * self.slope + self.intercept, lit(_MAX_LOG_ODDS))
        return 1 / (1 + exp(least(-log_odds, lit(_MAX_LOG_ODDS))))
