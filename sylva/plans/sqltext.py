"""Shared fragments of the reference SQL (DuckDB dialect) for the tests.

The reference SQL states what a query returns, independent of the Spark
plan; the tests run it in DuckDB over the same Parquet tables registered
as views and compare.  Arrays are 1-based in DuckDB.
"""

from __future__ import annotations

from sylva.functions.layout import FEATURE_COLUMNS, N_FEATURES, N_MEASURES

FEATURE_LIST = "[" + ", ".join(f"{c}::DOUBLE" for c in FEATURE_COLUMNS) + "]"
COMPLETE = " AND ".join([f"{c} IS NOT NULL" for c in FEATURE_COLUMNS] + ["cover_type IS NOT NULL"])

# The samples table: complete rows of plots, one per plot_id.
SAMPLES_CTE = f"""samples AS (
  SELECT DISTINCT ON (plot_id) plot_id::BIGINT AS id, cover_type::INT AS label,
         {FEATURE_LIST} AS features, site_id::BIGINT AS site_id, surveyed_at
  FROM plots WHERE {COMPLETE})"""


def ranges_cte(name: str, source: str, n: int = N_MEASURES) -> str:
    cols = ", ".join(f"min(features[{j + 1}]) AS lo{j}, max(features[{j + 1}]) AS hi{j}"
                     for j in range(n))
    return f"{name} AS (SELECT {cols} FROM {source})"


def rebuilt(exprs: dict[int, str], n: int = N_FEATURES, vec: str = "features") -> str:
    return "[" + ", ".join(exprs.get(j, f"{vec}[{j + 1}]") for j in range(n)) + "]"


BINNED_EXPR = rebuilt({j: f"floor((features[{j + 1}] - lo{j}) / (hi{j} - lo{j} + 1) * 3)::DOUBLE"
                       for j in range(N_MEASURES)})
# The same bins for values that may lie outside the fitted range.
CLIPPED_BINS_EXPR = BINNED_EXPR.replace("floor(", "least(greatest(floor(").replace(
    " * 3)::DOUBLE", " * 3), 0), 2)::DOUBLE")
SCALED_EXPR = rebuilt({j: f"CASE WHEN hi{j} = lo{j} THEN 0.0 ELSE (features[{j + 1}] - lo{j}) / (hi{j} - lo{j}) END"
                       for j in range(N_MEASURES)})


def unit_draw_sql(id_expr: str, seed: int = 0) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || ({id_expr})::VARCHAR), 1, 8))::UBIGINT::DOUBLE"
            f" / 4294967296.0)")


def nb_predictions_ctes(train: str, test: str, d: int = N_FEATURES) -> str:
    """CTEs nb_cls, nb_params, nb_scores, nb_pred over ``train`` and ``test`` relations."""
    sums = ", ".join(f"sum(features[{j + 1}])" for j in range(d))
    return f"""nb_cls AS (SELECT label, count(*) AS n, [{sums}] AS s FROM {train} GROUP BY label),
nb_tot AS (SELECT sum(n) AS total, count(*) AS c FROM nb_cls),
nb_params AS (
  SELECT label, ln(n + 1) - ln(total + c) AS log_prior,
         list_transform(s, lambda v: ln(v + 1) - ln(list_sum(s) + {d})) AS theta
  FROM nb_cls, nb_tot),
nb_scores AS (
  SELECT t.id, t.label, p.label AS cls,
         list_reduce(list_concat([p.log_prior],
                     list_transform(range(1, {d + 1}), lambda j: t.features[j] * p.theta[j])),
                     lambda a, b: a + b) AS score
  FROM {test} t, nb_params p),
nb_pred AS (
  SELECT id, label, cls AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, cls) AS rn FROM nb_scores)
  WHERE rn = 1)"""


# Binned samples with their 60/40 seeded split.
BAYES_SPLIT_CTES = f"""{SAMPLES_CTE},
{ranges_cte('bin_ranges', 'samples')},
binned AS (SELECT id, label, site_id, {BINNED_EXPR} AS features FROM samples, bin_ranges),
tagged AS (SELECT *, {unit_draw_sql('id')} AS u FROM binned),
train AS (SELECT * FROM tagged WHERE u < 0.6),
test AS (SELECT * FROM tagged WHERE u >= 0.6)"""


# Validity of raw CSV lines and the numbered samples of the valid ones.
CSV_CHECKED_CTES = r"""csv_fields AS (
  SELECT line_id, file_name, line_no, line,
         string_split(regexp_replace(line, '\r\z', ''), ',') AS fields
  FROM plot_lines),
csv_ints AS (
  SELECT *, list_transform(fields, lambda x: CASE WHEN regexp_full_match(x, '[ \t]*-?[0-9]+[ \t]*')
              THEN TRY_CAST(regexp_replace(x, '[ \t]', '', 'g') AS INTEGER) END) AS ints
  FROM csv_fields),
csv_checked AS (
  SELECT *, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                 WHEN len(fields) <> 55 THEN 'field_count'
                 WHEN list_count(ints) <> 55 THEN 'not_integer'
                 WHEN ints[55] NOT BETWEEN 1 AND 7 THEN 'label_range' END AS reason
  FROM csv_ints),
csv_samples AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, line_id,
         ints[55] AS label, list_transform(ints[1:54], lambda x: x::DOUBLE) AS features
  FROM csv_checked WHERE reason IS NULL)"""


def knn_set_ctes(n: int) -> str:
    """CTEs up to ``kset``: K(n) with scaled features and is_train."""
    return f"""{CSV_CHECKED_CTES},
kset_rows AS (SELECT * FROM csv_samples WHERE id < {n}),
{ranges_cte('kset_ranges', 'kset_rows')},
kset AS (
  SELECT id, label, {SCALED_EXPR} AS features,
         id < floor((SELECT count(*) FROM kset_rows)::DOUBLE * 0.7::DOUBLE) AS is_train
  FROM kset_rows, kset_ranges)"""


def squared_distance_sql(a: str, b: str, d: int = N_FEATURES) -> str:
    """Sum of squared differences in element order."""
    return (f"list_reduce(list_transform(range(1, {d + 1}), lambda j: "
            f"({a}[j] - {b}[j]) * ({a}[j] - {b}[j])), lambda x, y: x + y)")


def neighbours_cte(source: str, k: int, keys: str = "") -> str:
    """CTE ``nb``: k nearest training rows of each query of ``source``."""
    on = " AND ".join([f"q.{c} = t.{c}" for c in keys.split(",") if c] + ["NOT q.is_train", "t.is_train"])
    part = ", ".join([f"q_{c}" for c in keys.split(",") if c] + ["query_id"])
    sel = ", ".join([f"q.{c} AS q_{c}" for c in keys.split(",") if c] + ["q.id AS query_id"])
    return f"""nb_pairs AS (
  SELECT {sel}, t.id AS neighbor_id, t.label AS neighbor_label, q.label AS query_label,
         {squared_distance_sql('q.features', 't.features')} AS d2
  FROM {source} q JOIN {source} t ON {on}),
nb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY d2, neighbor_id) AS rank
                 FROM nb_pairs) WHERE rank <= {k})"""


VOTE_CTE = """votes AS (
  SELECT query_id, neighbor_label, count(*) AS v FROM nb GROUP BY ALL),
knn_pred AS (
  SELECT query_id AS id, neighbor_label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY v DESC, neighbor_label) AS rn FROM votes)
  WHERE rn = 1)"""


# Feed-line readers (DuckDB): a finite decimal, unsigned and signed.
UNSIGNED_RE = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SIGNED_RE = "-?" + UNSIGNED_RE


def feed_body(fmt: str) -> str:
    return (f"SELECT line_id, file_name, line_no, line, "
            f"regexp_replace(regexp_replace(line, '\\r\\z', ''), ' +\\z', '') AS body "
            f"FROM feed_lines WHERE fmt = '{fmt}'")


LABELED_VALID_CTES = f"""lab AS ({feed_body('labeled')}),
lab_parsed AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_replace(split_part(body, ',', 1), '\\.0\\z', '') AS INTEGER) AS label,
         list_transform(string_split(substr(body, strpos(body, ',') + 1), ' '), lambda t: TRY_CAST(t AS DOUBLE)) AS features
  FROM lab WHERE regexp_full_match(body, '-?[0-9]+(\\.0)?,{UNSIGNED_RE}( {UNSIGNED_RE}){{53}}')),
lab_valid AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, label, features FROM lab_parsed
  WHERE label BETWEEN 1 AND 7 AND list_bool_and(list_transform(features, lambda x: isfinite(x))))"""

LIBSVM_VALID_CTES = f"""svm AS ({feed_body('libsvm')}),
svm_split AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_replace(split_part(body, ' ', 1), '\\.0\\z', '') AS INTEGER) AS label,
         CASE WHEN strpos(body, ' ') = 0 THEN []::VARCHAR[]
              ELSE string_split(substr(body, strpos(body, ' ') + 1), ' ') END AS pairs
  FROM svm WHERE regexp_full_match(body, '-?[0-9]+(\\.0)?( [0-9]+:{SIGNED_RE})*')),
svm_parsed AS (
  SELECT file_name, line_no, label,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals
  FROM svm_split),
svm_valid AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, label,
         list_transform(range(1, 55), lambda j: coalesce(vals[list_position(idx, j)], 0.0)) AS features
  FROM svm_parsed
  WHERE label BETWEEN 1 AND 7
    AND list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND 54))
    AND idx = list_sort(idx) AND len(list_distinct(idx)) = len(idx)
    AND list_bool_and(list_transform(vals, lambda x: isfinite(x))))"""

INDEXED_VALID_CTES = f"""idx_lines AS ({feed_body('indexed')}),
idx_tok AS (SELECT *, string_split(body, ' ') AS tokens FROM idx_lines),
idx_ok AS (
  SELECT file_name, line_no, line_id, line, TRY_CAST(tokens[1] AS BIGINT) AS id,
         TRY_CAST(tokens[2] AS INTEGER) AS label,
         list_transform(tokens[3:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
  FROM idx_tok
  WHERE len(tokens) = 56 AND regexp_full_match(tokens[1], '[0-9]+')
    AND regexp_full_match(tokens[2], '-?[0-9]+')
    AND list_bool_and(list_transform(tokens[3:], lambda t: regexp_full_match(t, '{SIGNED_RE}')))),
idx_valid AS (
  SELECT * FROM idx_ok
  WHERE id IS NOT NULL AND label BETWEEN 1 AND 7 AND list_bool_and(list_transform(features, lambda x: isfinite(x)))),
idx_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line ORDER BY line_no) AS copy_no FROM idx_valid)
  WHERE copy_no = 1)"""
