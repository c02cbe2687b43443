"""Headerless comma-separated survey lines: 54 integer features, then the class.

A line is valid if, after dropping one trailing carriage return and the
ASCII spaces and tabs around each field, it splits on commas into exactly
55 fields, each an optional '-' and ASCII digits that fits INT, the last in
1..7.  Invalid lines are quarantined with the first rule they break:
'blank', 'field_count', 'not_integer' (headers included) or 'label_range'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.layout import N_FEATURES
from sylva.operators.numbering import head_in_order, with_line_id
from sylva.sources.parsed import Sink, valid_lines

INTEGER_FIELD = r"[ \t]*-?[0-9]+[ \t]*"
BLANK = r"^\s*\z"
N_FIELDS = N_FEATURES + 1


def csv_checked(lines: DataFrame, line: str = "line", n_features: int = N_FEATURES) -> DataFrame:
    """Lines with ``reason`` (null when valid), ``label`` and ``features``.

    Once a line has n + 1 fields, one anchored regex over the whole line
    checks every field's form, and a single array cast (null where a value
    does not fit INT) yields the integers; no per-field lambda runs.
    """
    well_formed = (r"^(?:" + INTEGER_FIELD + r",){" + str(n_features) + r"}"
                   + INTEGER_FIELD + r"\z")
    staged = (lines
              .withColumn("_body", F.regexp_replace(F.col(line), r"\r\z", ""))
              .withColumn("_n_fields", F.size(F.split("_body", ",", -1)))
              .withColumn("_formed", F.col("_body").rlike(well_formed))
              .withColumn("_ints", F.when(F.col("_formed"), F.split(
                  F.regexp_replace("_body", r"[ \t]", ""), ",", -1).try_cast("array<int>"))))
    ints = F.col("_ints")
    label = F.get(ints, n_features)
    reason = (F.when(F.col(line).rlike(BLANK), F.lit("blank"))
              .when(F.col("_n_fields") != n_features + 1, F.lit("field_count"))
              .when(~F.col("_formed") | (F.size(F.array_compact(ints)) != n_features + 1),
                    F.lit("not_integer"))
              .when(~label.between(1, 7), F.lit("label_range")))
    return (staged.withColumn("reason", reason).withColumn("label", label)
            .withColumn("features", F.slice(ints, 1, n_features).cast("array<double>"))
            .drop("_body", "_n_fields", "_formed", "_ints"))


SAMPLE_COLUMNS = ["label", "features"]


def read_labeled_csv(lines: DataFrame, quarantine: Sink | None = None,
                     columns: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Valid lines as samples (id, line_id and ``columns``), id in file order."""
    return with_line_id(valid_lines(csv_checked(lines), columns, quarantine), "id").select("id", "line_id", *columns)


def first_valid_csv(lines: DataFrame, n: int | None, quarantine: Sink | None = None) -> DataFrame:
    """The first ``n`` valid lines in file order (None: all), numbered from 0."""
    if n is None:
        return read_labeled_csv(lines, quarantine)
    valid = valid_lines(csv_checked(lines), SAMPLE_COLUMNS, quarantine)
    return head_in_order(valid, n, id_col="id").select("id", "line_id", *SAMPLE_COLUMNS)


def csv_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine: line_id, file_name, line_no and the first broken rule."""
    return (csv_checked(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "reason"))
