"""Column expressions: calendar parts, colour bands and labels, exact means."""

from airspark.functions.bands import color_band_of_sum, reading_label
from airspark.functions.dates import (calendar_date, epoch_micros, hour_number, hour_start, hour_time, month_number,
                                      parse_timestamp, weekend_flag, year_label, year_month)
from airspark.functions.numeric import exact_mean

__all__ = ["calendar_date", "color_band_of_sum", "epoch_micros", "exact_mean", "hour_number", "hour_start", "hour_time",
           "month_number", "parse_timestamp", "reading_label", "weekend_flag", "year_label", "year_month"]
