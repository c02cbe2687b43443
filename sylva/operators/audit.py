"""Rules that a typed survey plot should keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.layout import AREA_FLAGS, MEASURES, SOIL_FLAGS

#: Elevation that stands for "not measured".
SENTINEL_ELEVATION = -9999


def _one_hot(flags: list[str]) -> str:
    """SQL: exactly one flag is 1 and all others are 0."""
    packed = f"array({', '.join(flags)})"
    return (f"coalesce(size(filter({packed}, x -> x = 1)) = 1 AND size(filter({packed}, x -> x = 0)) = {len(flags) - 1}, "
            "false)")


#: Name of each rule and when a plot breaks it; ``_unknown`` marks a site that the sites table lacks.
RULES = {
    "missing_measure": " OR ".join(f"{measure} IS NULL" for measure in MEASURES),
    "sentinel_elevation": f"elevation = {SENTINEL_ELEVATION}",
    "area_flags": f"NOT {_one_hot(AREA_FLAGS)}",
    "soil_flags": f"NOT {_one_hot(SOIL_FLAGS)}",
    "missing_label": "cover_type IS NULL",
    "label_range": "cover_type NOT BETWEEN 1 AND 7",
    "unknown_site": "_unknown",
}


def broken_rules(plots: DataFrame, sites: DataFrame) -> DataFrame:
    """``id, rule``: every rule that a plot breaks, once however often the plot was delivered.

    A plot may break several rules; one that keeps all of them has no row.
    Unknown sites are found among the distinct site ids, so a site with many
    plots is looked up once.
    """
    site_ids = plots.where("site_id IS NOT NULL").select("site_id").distinct()
    unknown = site_ids.join(sites.select("site_id"), "site_id", "left_anti").withColumn("_unknown", F.lit(True))
    broken = F.filter(F.array(*[F.when(F.expr(test), name) for name, test in RULES.items()]), lambda r: r.isNotNull())
    checked = plots.join(unknown, "site_id", "left").select(F.col("plot_id").alias("id"), F.explode(broken).alias("rule"))
    return checked.distinct()
