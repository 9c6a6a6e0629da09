"""Scalar column expressions: dates, segment maps and special functions."""

from clientele.functions.dates import month_offset, month_start, ntz_literal, whole_days
from clientele.functions.segments import RFM_SEGMENT_MAP, map_patterns, rfm_segment
from clientele.functions.special import hyp2f1_series, log_beta, log_gamma, series_terms

__all__ = [
    "month_offset",
    "month_start",
    "ntz_literal",
    "whole_days",
    "RFM_SEGMENT_MAP",
    "map_patterns",
    "rfm_segment",
    "hyp2f1_series",
    "log_beta",
    "log_gamma",
    "series_terms",
]
