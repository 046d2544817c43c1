"""Scalar column expressions: ids, ages, regions, value mappings and ratios."""

from smallarea.functions.ages import AGE_BANDS, age_band, age_label_band, band_names, parse_age
from smallarea.functions.ids import id_text, normalize_id
from smallarea.functions.values import map_values, percent, ratio, recode, region_from_prefix

__all__ = [
    "AGE_BANDS",
    "age_band",
    "age_label_band",
    "band_names",
    "parse_age",
    "id_text",
    "normalize_id",
    "map_values",
    "percent",
    "ratio",
    "recode",
    "region_from_prefix",
]
