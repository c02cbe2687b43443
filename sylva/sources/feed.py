"""The three derived text formats the model jobs read and write.

* labeled:  ``label,v1 v2 ... v54`` (naive Bayes input)
* libsvm:   ``label 1:v1 2:v2 ... 54:v54`` (1-based, zeros may be omitted)
* indexed:  ``id label v1 ... v54`` (kNN input, 0-based id)

Each reader drops one trailing carriage return and trailing spaces, checks
the line against its format, and returns valid rows numbered in
(file_name, line_no) order; ``*_checked`` keeps every line with a
``reason`` that is null for valid lines, for the quarantine report.
Writers produce the same formats from samples, with integers written
without a fractional part and doubles in their shortest exact form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.layout import N_FEATURES
from sylva.operators.numbering import with_line_id
from sylva.sources.parsed import Sink, valid_lines

# A finite, unsigned decimal number, optionally with an exponent.
UNSIGNED = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SIGNED = r"-?" + UNSIGNED
LABEL = r"-?[0-9]+(?:\.0)?"


def _body(line: str = "line") -> Column:
    no_cr = F.regexp_replace(F.col(line), r"\r\z", "")
    return F.regexp_replace(no_cr, r" +\z", "")


def _label_ok(label: Column) -> Column:
    return label.isNotNull() & label.between(1, 7)


def _finite(values: Column) -> Column:
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < F.lit(float("inf"))))


def _to_label(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0\z", "").try_cast("int")


# --- labeled text -----------------------------------------------------------

def labeled_checked(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    # Each step is its own column, so the checks below read stored values
    # instead of re-running the text parse inside every lambda.
    staged = (lines.withColumn("_body", _body())
              .withColumn("_head", F.substring_index("_body", ",", 1))
              .withColumn("_tokens", F.split(F.substring(F.col("_body"), F.length("_head") + 2, 1 << 30), " ", -1))
              .withColumn("_values", F.transform("_tokens", lambda t: t.try_cast("double")))
              .withColumn("_label", _to_label(F.col("_head"))))
    body, head, tokens, values, label = (F.col(c) for c in ["_body", "_head", "_tokens", "_values", "_label"])
    reason = (F.when(F.col("line").rlike(r"^\s*\z"), F.lit("blank"))
              .when(~body.contains(","), F.lit("missing comma"))
              .when(~head.rlike(r"^" + LABEL + r"\z"), F.lit("label not an integer"))
              .when(~_label_ok(label), F.lit("label outside 1..7"))
              .when(F.size(tokens) != n_features, F.lit(f"not {n_features} values"))
              .when(~F.forall(tokens, lambda t: t.rlike(r"^" + UNSIGNED + r"\z")),
                    F.lit("value not a non-negative number"))
              .when(~_finite(values), F.lit("value not finite")))
    return (staged.withColumn("reason", reason).withColumn("label", label)
            .withColumn("features", values)
            .drop("_body", "_head", "_tokens", "_values", "_label"))


def _numbered(checked: DataFrame, quarantine: Sink | None) -> DataFrame:
    """Valid rows numbered in (file_name, line_no) order."""
    return with_line_id(valid_lines(checked, ["label", "features"], quarantine), "id").select("id", "label", "features")


def read_labeled_text(lines: DataFrame, quarantine: Sink | None = None) -> DataFrame:
    """Valid labeled lines as (id, label, features); ids in file order."""
    return _numbered(labeled_checked(lines), quarantine)


def format_labeled(samples: DataFrame) -> DataFrame:
    """(id, line): ``label,v1 ... vd`` with values truncated toward zero."""
    ints = F.transform("features", lambda x: x.cast("bigint").cast("string"))
    line = F.concat(F.col("label").cast("string"), F.lit(","), F.array_join(ints, " "))
    return samples.select("id", line.alias("line"))


# --- LIBSVM -------------------------------------------------------------------

def libsvm_checked(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    staged = (lines.withColumn("_body", _body())
              .withColumn("_head", F.substring_index("_body", " ", 1))
              .withColumn("_rest", F.substring(F.col("_body"), F.length("_head") + 2, 1 << 30))
              .withColumn("_pairs", F.when(F.col("_rest") == "", F.array().cast("array<string>"))
                          .otherwise(F.split("_rest", " ", -1)))
              .withColumn("_idx", F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int")))
              .withColumn("_vals", F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")))
              .withColumn("_label", _to_label(F.col("_head"))))
    head, pairs, idx, vals, label = (F.col(c) for c in ["_head", "_pairs", "_idx", "_vals", "_label"])
    # Lambdas touch only their own elements: a filter on ``reason`` may be
    # pushed below the staged columns, inlining the parse into the check.
    pairs_after = F.greatest(F.size(idx) - 1, F.lit(0))
    steps = F.zip_with(F.slice(idx, F.lit(2), pairs_after), F.slice(idx, F.lit(1), pairs_after),
                       lambda a, b: a > b)
    increasing = F.forall(steps, lambda up: up)
    pair_ok = F.forall(pairs, lambda p: p.rlike(r"^[0-9]+:" + SIGNED + r"\z"))
    reason = (F.when(F.col("line").rlike(r"^\s*\z"), F.lit("blank"))
              .when(~head.rlike(r"^" + LABEL + r"\z"), F.lit("label not an integer"))
              .when(~_label_ok(label), F.lit("label outside 1..7"))
              .when(~pair_ok, F.lit("pair not index:value"))
              .when(~F.forall(idx, lambda i: i.between(1, n_features)),
                    F.lit(f"index outside 1..{n_features}"))
              .when(~increasing, F.lit("indices not increasing"))
              .when(~_finite(vals), F.lit("value not finite")))
    checked = staged.withColumn("reason", reason)
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(n_features)),
        lambda j: F.coalesce(F.try_element_at(vals, F.nullif(F.array_position(idx, j), F.lit(0)).cast("int")),
                             F.lit(0.0)))
    return (checked.withColumn("label", label)
            .withColumn("features", F.when(F.col("reason").isNull(), dense))
            .drop("_body", "_head", "_rest", "_pairs", "_idx", "_vals", "_label"))


def read_libsvm(lines: DataFrame, quarantine: Sink | None = None) -> DataFrame:
    """Valid LIBSVM lines as dense (id, label, features); ids in file order."""
    return _numbered(libsvm_checked(lines), quarantine)


def format_libsvm(samples: DataFrame) -> DataFrame:
    """(id, line): ``label 1:v1 ... d:vd``, integers, zeros written out."""
    pairs = F.transform("features", lambda x, i: F.concat(
        (i + 1).cast("string"), F.lit(":"), x.cast("bigint").cast("string")))
    line = F.concat(F.col("label").cast("string"), F.lit(" "), F.array_join(pairs, " "))
    return samples.select("id", line.alias("line"))


# --- indexed text -------------------------------------------------------------

def indexed_checked(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    staged = (lines.withColumn("_tokens", F.split(_body(), " ", -1))
              .withColumn("_values", F.transform(F.slice("_tokens", 3, n_features),
                                                 lambda t: t.try_cast("double"))))
    tokens, values = F.col("_tokens"), F.col("_values")
    written_id = F.get(tokens, 0).try_cast("bigint")
    label = F.get(tokens, 1).try_cast("int")
    reason = (F.when(F.col("line").rlike(r"^\s*\z"), F.lit("blank"))
              .when(F.size(tokens) != n_features + 2, F.lit(f"not {n_features + 2} tokens"))
              .when(~F.get(tokens, 0).rlike(r"^[0-9]+\z") | written_id.isNull(),
                    F.lit("id not a non-negative integer"))
              .when(~F.get(tokens, 1).rlike(r"^-?[0-9]+\z") | ~_label_ok(label),
                    F.lit("label not an integer in 1..7"))
              .when(~F.forall(F.slice(tokens, 3, n_features), lambda t: t.rlike(r"^" + SIGNED + r"\z")),
                    F.lit("value not a number"))
              .when(~_finite(values), F.lit("value not finite")))
    return (staged.withColumn("reason", reason).withColumn("id", written_id)
            .withColumn("label", label).withColumn("features", values)
            .drop("_tokens", "_values"))


def indexed_without_copies(lines: DataFrame) -> DataFrame:
    """Valid indexed lines, of exact copies in a file the first only.

    Copies are merged as raw text before the parse: a line repeated many
    times costs one small group per task, and is parsed once.
    """
    ids = [F.min_by("line_id", "line_no").alias("line_id")] if "line_id" in lines.columns else []
    first = (lines.where(F.col("line").isNotNull()).groupBy("file_name", "line")
             .agg(*ids, F.min("line_no").alias("line_no")))
    return indexed_checked(first).where(F.col("reason").isNull())


def read_indexed_text(lines: DataFrame) -> DataFrame:
    """Valid indexed lines, exact copies dropped: (file_name, id, label, features)."""
    return indexed_without_copies(lines).select("file_name", "id", "label", "features")


def format_indexed(samples: DataFrame) -> DataFrame:
    """(id, label, features, line): ``id label v1 ... vd``.

    Doubles are written in their shortest form that parses back exactly.
    """
    values = F.transform("features", lambda x: x.cast("string"))
    line = F.concat_ws(" ", F.col("id").cast("string"), F.col("label").cast("string"),
                       F.array_join(values, " "))
    return samples.select("id", "label", "features", line.alias("line"))


# --- quarantine of all three ----------------------------------------------------

def text_line_errors(feed: DataFrame) -> DataFrame:
    """Invalid feed lines of every format with a short reason."""
    cols = ["line_id", "fmt", "file_name", "line_no", "reason"]
    parts = [
        labeled_checked(feed.where(F.col("fmt") == "labeled")).select(*cols),
        libsvm_checked(feed.where(F.col("fmt") == "libsvm")).select(*cols),
        indexed_checked(feed.where(F.col("fmt") == "indexed")).select(*cols),
        feed.where(~F.col("fmt").isin("labeled", "libsvm", "indexed"))
            .select("line_id", "fmt", "file_name", "line_no", F.lit("unknown format").alias("reason")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())
