"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
callers stay inside whole-stage code generation and never start Python workers.
"""

from storelens.functions.parsing import (
    TIMESTAMP_PATTERN,
    as_col,
    elite_years,
    parse_date_prefix,
    parse_time,
    split_items,
    split_items_raw,
    trim_ws,
)
from storelens.functions.geo import (
    EARTH_RADIUS_KM,
    distance_score,
    haversine_km,
)
from storelens.functions.text import (
    STOP_WORDS,
    clean_text,
    word_array,
)

__all__ = [
    "TIMESTAMP_PATTERN",
    "as_col",
    "elite_years",
    "parse_date_prefix",
    "parse_time",
    "split_items",
    "split_items_raw",
    "trim_ws",
    "EARTH_RADIUS_KM",
    "distance_score",
    "haversine_km",
    "STOP_WORDS",
    "clean_text",
    "word_array",
]
