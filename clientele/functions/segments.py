"""Pattern-to-label maps used to name customer segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segment names keyed by a regular expression over the two-character text
# "<recency score><frequency score>". The ten patterns cover all 25 cells once.
# 'cant_loose' is the established spelling of the segment name.
RFM_SEGMENT_MAP = {
    r"[1-2][1-2]": "hibernating",
    r"[1-2][3-4]": "at_risk",
    r"[1-2]5": "cant_loose",
    r"3[1-2]": "about_to_sleep",
    r"33": "need_attention",
    r"[3-4][4-5]": "loyal_customers",
    r"41": "promising",
    r"51": "new_customers",
    r"[4-5][2-3]": "potential_loyalists",
    r"5[4-5]": "champions",
}


def map_patterns(text: Column, mapping: dict[str, str]) -> Column:
    """Label of the first pattern that matches the whole of ``text``; null if none does."""
    expr = None
    for pattern, label in mapping.items():
        cond = text.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rfm_segment(recency_score: Column, frequency_score: Column,
                mapping: dict[str, str] | None = None) -> Column:
    """Segment name from the recency and frequency scores (monetary plays no part)."""
    code = F.concat(recency_score.cast("string"), frequency_score.cast("string"))
    return map_patterns(code, mapping or RFM_SEGMENT_MAP)
