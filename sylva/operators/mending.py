"""Missing measures replaced by what is typical of their group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.ranking import kth_smallest


def mend_measures(rows: DataFrame, measures: list[str], by: str,
                  stored: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """``rows`` with null measures filled in, and ``n_mended``, the number of them.

    A null becomes the lower median of the measure's values in the same group; in
    a group without values, or where ``by`` is null, that of all rows.  Without any
    value it stays null.  ``stored`` writes a table that
    is read more than once and returns it.

    Only rows with gaps meet the medians, so complete rows are
    never shuffled.
    """
    def long(df: DataFrame, keep: str) -> DataFrame:
        return df.select(keep, F.posexplode(F.array(*[F.col(m).cast("double") for m in measures])).alias("_p", "_value"))

    known = stored(long(rows, by).where("_value IS NOT NULL").groupBy(by, "_p", "_value").agg(
        F.count(F.lit(1)).alias("_n")), "measure_counts")
    overall = {r["_p"]: r["_value"] for r in kth_smallest(known, ["_p"], "_value", count_col="_n").collect()}
    local = kth_smallest(known.where(F.col(by).isNotNull()), [by, "_p"], "_value", count_col="_n").select(
        by, F.struct("_p", "_value").alias("_median"))
    medians = local.groupBy(by).agg(F.map_from_entries(F.collect_list("_median")).alias("_medians"))

    def filled(at: int, name: str) -> Column:
        typical = F.coalesce(F.try_element_at("_medians", F.lit(at)), F.lit(overall.get(at)).cast("double"))
        return F.coalesce(F.col(name), typical.cast(rows.schema[name].dataType)).alias(name)

    def gaps() -> Column:
        return sum((F.col(m).isNull().cast("int") for m in measures), F.lit(0))

    others = [c for c in rows.columns if c not in measures]
    whole = rows.where(gaps() == 0).withColumn("n_mended", F.lit(0))
    mended = rows.where(gaps() > 0).withColumn("_gaps", gaps()).join(medians, by, "left").select(
        *others, "_gaps", *[filled(at, m) for at, m in enumerate(measures)])
    return whole.unionByName(mended.withColumn("n_mended", F.col("_gaps") - gaps()).drop("_gaps"))
