"""The survey's feature layout.

A survey plot carries 54 features in a fixed order: the 10 terrain measures,
the 4 wilderness-area flags, then the 40 soil-type flags.  The class is the
cover type 1..7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 10 terrain measures, in feature order.
MEASURES = [
    "elevation",
    "aspect",
    "slope",
    "hdist_hydrology",
    "vdist_hydrology",
    "hdist_roadway",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "hdist_firepoint",
]
AREA_FLAGS = [f"area_{i}" for i in range(4)]
SOIL_FLAGS = [f"soil_{i}" for i in range(40)]
FEATURE_COLUMNS = MEASURES + AREA_FLAGS + SOIL_FLAGS

N_MEASURES = len(MEASURES)
N_FEATURES = len(FEATURE_COLUMNS)
LABELS = list(range(1, 8))

SAMPLE_SCHEMA = "id BIGINT, label INT, features ARRAY<DOUBLE>"


def feature_array(columns: list[str] | None = None) -> Column:
    """Pack columns, in order, into one ``ARRAY<DOUBLE>``; nulls stay in place."""
    cols = columns or FEATURE_COLUMNS
    return F.array(*[F.col(c).cast("double") for c in cols])


def element(features: str | Column, index: int) -> Column:
    """The 0-based ``index``-th element of a feature vector."""
    col = F.col(features) if isinstance(features, str) else features
    return col.getItem(index)
