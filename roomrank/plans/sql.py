"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one query over the raw tables, registered as views under
their table names, written independently of the Spark code path; the tests
compare every job that has one with it. Queries whose result depends on an
iterative fit, a seeded draw or files written on the way have no entry
here; their tests check properties instead.
"""

from __future__ import annotations

from roomrank import schema as S

# --------------------------------------------------------------------------
# Shared pieces
# --------------------------------------------------------------------------

_X = S.FEATURE_COLUMNS

_WEIGHT_PIVOT = (
    "SELECT "
    + ", ".join(f"max(weight) FILTER (WHERE feature = {i}) AS w{i}" for i in range(len(_X) + 1))
    + " FROM (SELECT feature, avg(weight) AS weight FROM trainer_weights GROUP BY feature)"
)


def _term(i: int) -> str:
    if i == 0:
        return "w0"
    x = f"CAST({_X[i - 1]} AS DOUBLE)"
    return f"CASE WHEN {x} IS NOT NULL AND {x} <> 0 AND w{i} IS NOT NULL THEN {x} * w{i} END"


_ANY_TERM = " OR ".join(f"({_term(i)}) IS NOT NULL" for i in range(len(_X) + 1))
_SUM_TERMS = "0.0" + "".join(f" + coalesce({_term(i)}, 0.0)" for i in range(len(_X) + 1))
_MARGIN = f"CASE WHEN {_ANY_TERM} THEN {_SUM_TERMS} END"

SCORED_FEATURE_ROWS = f"""
WITH wp AS ({_WEIGHT_PIVOT}),
m AS (
  SELECT i.srch_id, i.prop_id, i.position, i.date_time, i.booking_bool AS actual, {_MARGIN} AS margin
  FROM impressions i CROSS JOIN wp WHERE i.random_bool = 0
)
SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM m
"""

RATING_ROWS = """
SELECT srch_id, prop_id,
  4.0 * ((coalesce(prop_location_score2, 0.13083132) - 0.13083132) / 0.1384)
  + 2.0 * ((promotional_flag - 0.2222) / 0.4157379)
  + 1.0 * ((coalesce(prop_review_score, 3.8) - 3.8) / 1.0)
  + 1.0 * ((prop_starrating - 3.186) / 1.045) AS rating
FROM impressions WHERE prop_id IS NOT NULL
"""

_FACTOR_MODEL = """
up AS (
  SELECT srch_id, p - 1 AS pos, avg(v) AS v FROM (
    SELECT srch_id, unnest(factors) AS v, generate_subscripts(factors, 1) AS p
    FROM trainer_user_factors) GROUP BY srch_id, p),
ip AS (
  SELECT prop_id, p - 1 AS pos, avg(v) AS v FROM (
    SELECT prop_id, unnest(factors) AS v, generate_subscripts(factors, 1) AS p
    FROM trainer_item_factors) GROUP BY prop_id, p),
um AS (
  SELECT u.srch_id, f.factors, u.bias, u.parts FROM
    (SELECT srch_id, avg(bias) AS bias, count(*) AS parts FROM trainer_user_factors GROUP BY srch_id) u
    LEFT JOIN (SELECT srch_id, list(v ORDER BY pos) AS factors FROM up GROUP BY srch_id) f USING (srch_id)),
im AS (
  SELECT u.prop_id, f.factors, u.bias, u.parts FROM
    (SELECT prop_id, avg(bias) AS bias, count(*) AS parts FROM trainer_item_factors GROUP BY prop_id) u
    LEFT JOIN (SELECT prop_id, list(v ORDER BY pos) AS factors FROM ip GROUP BY prop_id) f USING (prop_id))
"""


def _dot(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE "
        f"list_reduce(list_prepend(0.0, list_transform(list_zip({a}, {b}), lambda z: coalesce(z[1] * z[2], 0.0))), lambda x, y: x + y) END"
    )


def _predicted(mu: str, pu: str, bu: str, qi: str, bi: str) -> str:
    return f"{mu} + coalesce({bu}, 0.0) + coalesce({bi}, 0.0) + coalesce({_dot(pu, qi)}, 0.0)"


# --------------------------------------------------------------------------
# Classifier and scoring
# --------------------------------------------------------------------------

FEATURE_VIEW = f"SELECT {', '.join(S.FEATURE_VIEW_COLUMNS)} FROM impressions WHERE random_bool = 0"

CORRELATION_WITH_BOOKING = f"""
WITH v AS (
  SELECT CAST(booking_bool AS DOUBLE) AS y, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in S.SCREEN_COLUMNS)}
  FROM impressions WHERE random_bool = 0),
u AS (UNPIVOT v ON {', '.join(S.SCREEN_COLUMNS)} INTO NAME feature VALUE x)
SELECT feature,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr,
  CAST(count(*) AS BIGINT) AS n
FROM u WHERE y IS NOT NULL GROUP BY feature
"""

_ENTRIES = ", ".join(
    f"{{'feature': {i + 1}, 'value': CAST({c} AS DOUBLE)}}" for i, c in enumerate(_X)
)
SPARSE_FEATURE_ROWS = f"""
SELECT srch_id, prop_id, position, CAST(booking_bool AS DOUBLE) AS label,
  list_filter([{_ENTRIES}], lambda e: e.value IS NOT NULL AND e.value <> 0) AS features
FROM impressions WHERE random_bool = 0
"""

SPLIT_SIZES = """
WITH n AS (SELECT count(*) AS n FROM impressions WHERE random_bool = 0)
SELECT 'all' AS split, n AS rows FROM n
UNION ALL SELECT 'train', CAST(floor(n * 4 / 5) AS BIGINT) FROM n
UNION ALL SELECT 'test', n - CAST(floor(n * 4 / 5) AS BIGINT) FROM n
"""

AVERAGED_WEIGHTS = "SELECT feature, avg(weight) AS weight, count(weight) AS trainers FROM trainer_weights GROUP BY feature"

CLASSES_OF_FEATURE_ROWS = f"SELECT srch_id, prop_id, position, probability, predicted FROM ({SCORED_FEATURE_ROWS})"

ACCURACY_OF_AVERAGED_MODEL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS correct,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE predicted = actual) AS DOUBLE) / count(*) END AS accuracy
FROM ({SCORED_FEATURE_ROWS})
"""

CONFUSION_CELLS = f"""
WITH s AS ({SCORED_FEATURE_ROWS}),
g AS (SELECT p, a FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(p, a))
SELECT g.p AS predicted, g.a AS actual, count(s.actual) AS n
FROM g LEFT JOIN s ON s.predicted = g.p AND s.actual = g.a GROUP BY g.p, g.a
"""

CLASS_ERRORS = f"""
WITH s AS ({SCORED_FEATURE_ROWS}),
g AS (SELECT a FROM (VALUES (0), (1)) t(a))
SELECT g.a AS actual, count(s.actual) AS n, count(s.actual) FILTER (WHERE s.predicted <> s.actual) AS errors,
  CASE WHEN count(s.actual) > 0 THEN CAST(count(s.actual) FILTER (WHERE s.predicted <> s.actual) AS DOUBLE) / count(s.actual) END AS class_error
FROM g LEFT JOIN s ON s.actual = g.a GROUP BY g.a
"""

MISCLASSIFICATION = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE predicted <> actual) AS wrong,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE predicted <> actual) AS DOUBLE) / count(*) END AS rate
FROM ({SCORED_FEATURE_ROWS})
"""

_ROC_COUNTS = f"""
s AS (SELECT round(probability, 10) AS t, actual FROM ({SCORED_FEATURE_ROWS}) WHERE probability IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual = 0) AS N FROM ({SCORED_FEATURE_ROWS})),
c AS (SELECT t, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg FROM s GROUP BY t),
cum AS (SELECT t, pos, neg,
  sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_cum,
  sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_cum FROM c)
"""

ROC_POINTS = f"""
WITH {_ROC_COUNTS}
SELECT cum.t AS threshold,
  CASE WHEN tot.N > 0 THEN CAST(neg_cum AS DOUBLE) / tot.N END AS fpr,
  CASE WHEN tot.P > 0 THEN CAST(pos_cum AS DOUBLE) / tot.P END AS tpr
FROM cum CROSS JOIN tot
UNION ALL
SELECT NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""

ROC_AREA = f"""
WITH {_ROC_COUNTS}
SELECT tot.P AS positives, tot.N AS negatives,
  CASE WHEN tot.P > 0 AND tot.N > 0 THEN
    (SELECT sum(neg * (pos_cum - pos + 0.5 * pos)) FROM cum) / (CAST(tot.P AS DOUBLE) * tot.N) END AS auc
FROM tot
"""

FIXED_MODEL_EVALUATION = f"""
WITH s AS ({SCORED_FEATURE_ROWS}),
k AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE predicted = 0 AND actual = 0) AS tn, count(*) FILTER (WHERE predicted = 1 AND actual = 0) AS fp,
  count(*) FILTER (WHERE predicted = 0 AND actual = 1) AS fn, count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp FROM s),
a AS ({ROC_AREA})
SELECT n, tn, fp, fn, tp,
  CASE WHEN n > 0 THEN CAST(tn + tp AS DOUBLE) / n END AS accuracy,
  CASE WHEN n > 0 THEN CAST(fp + fn AS DOUBLE) / n END AS error,
  CASE WHEN tn + fp > 0 THEN CAST(fp AS DOUBLE) / (tn + fp) END AS neg_error,
  CASE WHEN fn + tp > 0 THEN CAST(fn AS DOUBLE) / (fn + tp) END AS pos_error,
  a.auc
FROM k CROSS JOIN a
"""

# --------------------------------------------------------------------------
# Sparse text rows
# --------------------------------------------------------------------------

_TOKENS = "list_filter(string_split_regex(trim(regexp_replace(line, '\\r$', '')), ' +'), lambda t: t <> '')"
_PARSED_ENTRIES = f"""list_transform({_TOKENS}[2:], lambda t: {{
    'feature': CASE WHEN regexp_full_match(CASE WHEN strpos(t, ':') > 0 THEN split_part(t, ':', 1) ELSE t END, '[+-]?[0-9]+')
                    THEN TRY_CAST(CASE WHEN strpos(t, ':') > 0 THEN split_part(t, ':', 1) ELSE t END AS INTEGER) END,
    'value': CASE WHEN strpos(t, ':') > 0 THEN TRY_CAST(substr(t, strpos(t, ':') + 1) AS DOUBLE) END}})"""

PARSED_SPARSE_ENTRIES = f"""
SELECT file, line_no, {_PARSED_ENTRIES} AS features
FROM libsvm_lines WHERE trim(regexp_replace(line, '\\r$', '')) <> ''
"""

SPARSE_ROWS = f"""
WITH p AS (
  SELECT file, line_no,
    CASE {_TOKENS}[1] WHEN '1' THEN 1 WHEN '+1' THEN 1 WHEN '0' THEN 0 WHEN '-1' THEN 0 END AS label,
    {_PARSED_ENTRIES} AS features
  FROM libsvm_lines WHERE trim(regexp_replace(line, '\\r$', '')) <> ''),
good AS (
  SELECT * FROM p WHERE label IS NOT NULL
    AND len(list_filter(features, lambda e: e.feature IS NULL OR e.feature < 1 OR e.value IS NULL OR isnan(e.value) OR isinf(e.value))) = 0
    AND len(list_distinct(list_transform(features, lambda e: e.feature))) = len(features))
SELECT CAST(row_number() OVER (ORDER BY file, line_no) AS BIGINT) AS rowid, file, line_no, label,
  list_sort(features) AS features
FROM good
"""

RECODED_LABELS = """
SELECT file, line_no,
  CASE split_part(trim(line), ' ', 1) WHEN '1' THEN 1 WHEN '+1' THEN 1 WHEN '0' THEN 0 WHEN '-1' THEN 0 END AS label,
  CASE WHEN strpos(ltrim(line), ' ') > 0 THEN substr(ltrim(line), strpos(ltrim(line), ' ') + 1) ELSE '' END AS rest
FROM libsvm_lines WHERE trim(line) <> ''
"""

NUMBERED_IMPRESSIONS = """
SELECT row_number() OVER (ORDER BY srch_id, position, prop_id NULLS FIRST, price_usd, click_bool) AS rowid,
  srch_id, position, prop_id, price_usd, click_bool
FROM impressions
"""

SPARSE_ROWS_WITH_INTERCEPT = f"""
SELECT rowid, label, list_append(features, {{'feature': 0, 'value': 1.0}}) AS features FROM ({SPARSE_ROWS})
"""

LONG_SPARSE_ENTRIES = f"""
SELECT rowid, label, e.feature AS feature, e.value AS value
FROM (SELECT rowid, label, unnest(features) AS e FROM ({SPARSE_ROWS_WITH_INTERCEPT}))
"""

LONG_ENTRIES_WITH_WEIGHTS = f"""
SELECT l.rowid, l.feature, l.value, w.weight
FROM ({LONG_SPARSE_ENTRIES}) l LEFT JOIN (SELECT feature, avg(weight) AS weight FROM trainer_weights GROUP BY feature) w
  ON l.feature = w.feature
"""

SPARSE_MARGINS = f"""
SELECT rowid, sum(value * weight) AS margin, 1.0 / (1.0 + exp(-sum(value * weight))) AS probability
FROM ({LONG_ENTRIES_WITH_WEIGHTS}) GROUP BY rowid
"""

SPARSE_PREDICTIONS = f"""
SELECT rowid, probability AS prob, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS label FROM ({SPARSE_MARGINS})
"""

ACTUALS_BESIDE_PREDICTIONS = f"""
SELECT r.rowid, r.label AS actual, p.label AS predicted, p.prob AS probability
FROM ({SPARSE_ROWS}) r JOIN ({SPARSE_PREDICTIONS}) p ON r.rowid = p.rowid
"""

SPARSE_ROW_COUNTS = f"""
SELECT count(*) AS rows, count(rowid) AS rowids, count(DISTINCT rowid) AS distinct_rowids,
  count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE len(features) = 0) AS empty
FROM ({SPARSE_ROWS})
"""

HOLDOUT_ROWS = f"SELECT rowid, label, features FROM ({SPARSE_ROWS}) WHERE rowid % 5 = 0"

SPARSE_ROWS_READ_BACK = f"SELECT rowid, CAST(label AS DOUBLE) AS label, features FROM ({SPARSE_ROWS})"

# --------------------------------------------------------------------------
# Text drops
# --------------------------------------------------------------------------


def _field_sql(i: int, dtype, nulls: tuple[str, ...]) -> tuple[str, str]:
    """(value expression, form check) of field i of the split line ``f``."""
    tok = f"f[{i + 1}]"
    null_check = " OR ".join(f"{tok} = '{t.replace(chr(92), chr(92))}'" for t in nulls) or "FALSE"
    name = dtype.simpleString()
    if name == "string":
        return f"CASE WHEN {null_check} THEN NULL ELSE {tok} END", "TRUE"
    if name in ("int", "bigint"):
        sql_type = "INTEGER" if name == "int" else "BIGINT"
        form = f"regexp_full_match({tok}, '[+-]?[0-9]+')"
    else:
        sql_type = "DOUBLE"
        form = f"regexp_full_match({tok}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"CASE WHEN {null_check} THEN NULL ELSE TRY_CAST({tok} AS {sql_type}) END"
    ok = f"(({null_check}) OR ({form} AND TRY_CAST({tok} AS {sql_type}) IS NOT NULL))"
    return value, ok


def _parsed_lines(columns, nulls, source: str, header: bool) -> str:
    names = [c for c, _ in columns]
    parts = [_field_sql(i, t, nulls) for i, (_, t) in enumerate(columns)]
    values = ", ".join(f"{v} AS {n}" for (v, _), n in zip(parts, names))
    checks = " AND ".join(ok for _, ok in parts)
    header_cond = f"AND txt <> '{','.join(names)}'" if header else ""
    return f"""
SELECT file, line_no, {values}
FROM (SELECT file, line_no, txt, string_split(txt, ',') AS f
      FROM (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS txt FROM {source})
      WHERE txt <> '' {header_cond})
WHERE len(f) = {len(columns)} AND {checks}
"""


_TRAIN_LINES = "(SELECT * FROM csv_lines WHERE starts_with(file, 'landing/train/'))"
_FEATURE_LINES = "(SELECT * FROM csv_lines WHERE starts_with(file, 'landing/features/'))"
_FEATURE_FIELDS = [(c, S.IMPRESSION_TYPES[c]) for c in S.FEATURE_VIEW_COLUMNS]

LOADED_DROP_ROWS = _parsed_lines(S.IMPRESSION_COLUMNS, ("", "\\N", "NULL"), _TRAIN_LINES, header=True)
DROP_ROWS_WITHOUT_POSITION = f"SELECT {', '.join(S.IMPRESSION_NAMES)} FROM ({LOADED_DROP_ROWS})"
LOADED_FEATURE_ROWS = _parsed_lines(_FEATURE_FIELDS, ("\\N",), _FEATURE_LINES, header=False)

FEATURE_FIELDS_WITH_NULLS = f"""
SELECT file, line_no, CAST(p AS INTEGER) AS pos, CASE WHEN v = '\\N' THEN NULL ELSE v END AS field
FROM (SELECT file, line_no, unnest(f) AS v, generate_subscripts(f, 1) AS p
      FROM (SELECT file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM {_FEATURE_LINES}
            WHERE regexp_replace(line, '\\r$', '') <> ''))
"""


def _lenient_cast(i: int, dtype) -> str:
    tok = f"f[{i + 1}]"
    name = dtype.simpleString()
    if name in ("int", "bigint"):
        t = "INTEGER" if name == "int" else "BIGINT"
        return f"CASE WHEN {tok} <> '\\N' AND regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS {t}) END"
    return (
        f"CASE WHEN {tok} <> '\\N' AND regexp_full_match({tok}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST({tok} AS DOUBLE) END"
    )


CAST_FEATURE_FIELDS = f"""
SELECT file, line_no, {', '.join(f'{_lenient_cast(i, t)} AS {n}' for i, (n, t) in enumerate(_FEATURE_FIELDS))}
FROM (SELECT file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM {_FEATURE_LINES}
      WHERE regexp_replace(line, '\\r$', '') <> '')
WHERE len(f) = {len(_FEATURE_FIELDS)}
"""

GLM_INPUT_FROM_FILES = f"""
SELECT file, line_no, booking_bool, srch_booking_window, srch_children_count, srch_length_of_stay, srch_room_count,
  prop_starrating, coalesce(CAST(prop_review_score AS DOUBLE), 3.8) AS prop_review_score, promotional_flag,
  coalesce(CAST(prop_location_score2 AS DOUBLE), 0.1308) AS prop_location_score2
FROM ({LOADED_FEATURE_ROWS})
"""

DESIGN_ROWS = f"""
SELECT file, line_no, CAST(booking_bool AS DOUBLE) AS label,
  [{', '.join(f'CAST({c} AS DOUBLE)' for c in S.LASSO_PREDICTORS)}] AS x
FROM ({GLM_INPUT_FROM_FILES})
WHERE booking_bool IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in S.LASSO_PREDICTORS)}
"""

ALL_LINES = "SELECT file, line_no, line FROM csv_lines"

# --------------------------------------------------------------------------
# Ratings and factor models
# --------------------------------------------------------------------------

KNOWN_HOTEL_ROWS = f"SELECT {', '.join(S.IMPRESSION_NAMES)} FROM impressions WHERE prop_id IS NOT NULL"

IMPUTED_SCORES = """
SELECT srch_id, prop_id, coalesce(prop_location_score2, 0.13083132) AS prop_location_score2,
  coalesce(prop_review_score, 3.8) AS prop_review_score, promotional_flag, prop_starrating
FROM impressions WHERE prop_id IS NOT NULL
"""

ZSCORES = """
SELECT srch_id, prop_id,
  (coalesce(prop_location_score2, 0.13083132) - 0.13083132) / 0.1384 AS z_location,
  (coalesce(prop_review_score, 3.8) - 3.8) / 1.0 AS z_review,
  (promotional_flag - 0.2222) / 0.4157379 AS z_promotion,
  (prop_starrating - 3.186) / 1.045 AS z_stars
FROM impressions WHERE prop_id IS NOT NULL
"""

RATING_STATS = f"""
SELECT count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM ({RATING_ROWS})
"""

GLOBAL_MEAN_RATING = f"SELECT count(*) AS n, avg(rating) AS mu FROM ({RATING_ROWS})"

BIAS_BASELINE = f"""
WITH r AS ({RATING_ROWS}),
mu AS (SELECT avg(rating) AS mu FROM r),
bi AS (SELECT prop_id, avg(rating - mu) AS bi FROM r CROSS JOIN mu GROUP BY prop_id),
bu AS (SELECT srch_id, avg(rating - mu - coalesce(bi, 0.0)) AS bu FROM r CROSS JOIN mu LEFT JOIN bi USING (prop_id) GROUP BY srch_id),
p AS (SELECT r.rating, mu.mu, mu.mu + coalesce(bu.bu, 0.0) + coalesce(bi.bi, 0.0) AS pred
      FROM r CROSS JOIN mu LEFT JOIN bi USING (prop_id) LEFT JOIN bu USING (srch_id))
SELECT count(*) AS n, sqrt(avg((mu - rating) * (mu - rating))) AS rmse_mean,
  avg(abs(pred - rating)) AS mae_bias, sqrt(avg((pred - rating) * (pred - rating))) AS rmse_bias
FROM p
"""

AVERAGED_FACTOR_MODELS = f"""
WITH {_FACTOR_MODEL}
SELECT 'user' AS kind, CAST(srch_id AS BIGINT) AS id, factors, bias, parts FROM um
UNION ALL
SELECT 'item', CAST(prop_id AS BIGINT), factors, bias, parts FROM im
"""

SHARED_INDEX_MODEL = f"""
WITH {_FACTOR_MODEL}
SELECT coalesce(CAST(um.srch_id AS BIGINT), CAST(im.prop_id AS BIGINT)) AS idx,
  um.factors AS Pu, im.factors AS Qi, um.bias AS Bu, im.bias AS Bi
FROM um FULL OUTER JOIN im ON CAST(um.srch_id AS BIGINT) = CAST(im.prop_id AS BIGINT)
"""

PREDICTED_RATINGS = f"""
WITH {_FACTOR_MODEL}, r AS ({RATING_ROWS})
SELECT r.srch_id, r.prop_id, r.rating AS actual,
  {_predicted('-0.0692', 'um.factors', 'um.bias', 'im.factors', 'im.bias')} AS predicted
FROM r LEFT JOIN um ON r.srch_id = um.srch_id LEFT JOIN im ON r.prop_id = im.prop_id
"""

RATING_ERRORS = f"""
SELECT count(*) AS n, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
FROM ({PREDICTED_RATINGS}) WHERE predicted IS NOT NULL AND actual IS NOT NULL
"""

FACTOR_MODEL_EVALUATION = f"""
WITH {_FACTOR_MODEL}, r AS ({RATING_ROWS}),
p AS (SELECT r.rating, um.srch_id AS known_user, im.prop_id AS known_item,
  {_predicted('-0.0692', 'um.factors', 'um.bias', 'im.factors', 'im.bias')} AS predicted
  FROM r LEFT JOIN um ON r.srch_id = um.srch_id LEFT JOIN im ON r.prop_id = im.prop_id),
m AS (SELECT avg(rating) AS mean FROM r)
SELECT count(*) AS n, avg(abs(predicted - rating)) AS mae, sqrt(avg((predicted - rating) * (predicted - rating))) AS rmse,
  sqrt(avg((m.mean - rating) * (m.mean - rating))) AS rmse_mean,
  count(*) FILTER (WHERE known_user IS NULL) AS unknown_user, count(*) FILTER (WHERE known_item IS NULL) AS unknown_item
FROM p CROSS JOIN m
"""

UNSEEN_CANDIDATES = """
WITH u AS (SELECT DISTINCT srch_id FROM rec_requests),
c AS (SELECT DISTINCT prop_id FROM trainer_item_factors)
SELECT u.srch_id, c.prop_id FROM u CROSS JOIN c
WHERE c.prop_id NOT IN (SELECT i.prop_id FROM impressions i WHERE i.srch_id = u.srch_id)
"""

_SCORED_UNSEEN = f"""
{_FACTOR_MODEL},
users AS (SELECT DISTINCT srch_id FROM rec_requests),
seen AS (SELECT DISTINCT srch_id, prop_id FROM impressions WHERE prop_id IS NOT NULL),
pairs AS (
  SELECT um.srch_id, im.prop_id, um.factors AS Pu, um.bias AS Bu, im.factors AS Qi, im.bias AS Bi
  FROM users JOIN um USING (srch_id) CROSS JOIN im
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.srch_id = um.srch_id AND s.prop_id = im.prop_id)),
scored AS (SELECT *, {_predicted('-0.0692', 'Pu', 'Bu', 'Qi', 'Bi')} AS predicted FROM pairs)
"""

SCORED_CANDIDATE_PAIRS = f"WITH {_SCORED_UNSEEN} SELECT srch_id, prop_id, Pu, Bu, Qi, Bi, predicted FROM scored"

TOP_UNSEEN_PER_SEARCH = f"""
WITH {_SCORED_UNSEEN}
SELECT srch_id, CAST(rank AS INTEGER) AS rank, prop_id, predicted FROM (
  SELECT srch_id, prop_id, predicted,
    row_number() OVER (PARTITION BY srch_id ORDER BY predicted DESC, prop_id ASC) AS rank FROM scored)
WHERE rank <= 5
"""

TOP_UNSEEN_PER_REQUEST = f"""
WITH {_SCORED_UNSEEN},
ranked AS (SELECT srch_id, prop_id, predicted,
  row_number() OVER (PARTITION BY srch_id ORDER BY predicted DESC, prop_id ASC) AS rank FROM scored)
SELECT q.request_id, q.srch_id, CAST(r.rank AS INTEGER) AS rank, r.prop_id, r.predicted
FROM rec_requests q JOIN ranked r ON q.srch_id = r.srch_id
WHERE r.rank <= coalesce(q.k, 5)
"""

TOP_PREDICTED_PER_SEARCH = f"""
SELECT srch_id, CAST(rank AS INTEGER) AS rank, prop_id, predicted FROM (
  SELECT srch_id, prop_id, predicted,
    row_number() OVER (PARTITION BY srch_id ORDER BY predicted DESC, prop_id ASC) AS rank
  FROM (SELECT DISTINCT srch_id, prop_id, predicted FROM ({PREDICTED_RATINGS})))
WHERE rank <= 5
"""

ALL_LOG_ROWS = f"SELECT {', '.join(S.IMPRESSION_NAMES)} FROM impressions"

STREAM_SCORED_ROWS = f"SELECT srch_id, prop_id, position, date_time, probability, predicted FROM ({SCORED_FEATURE_ROWS})"


# --------------------------------------------------------------------------
# Ranking, hotel history and cold requests
# --------------------------------------------------------------------------

_GAIN = "sum(CASE WHEN {0} <= 38 THEN (power(2, grade) - 1) / log2({0} + 1) ELSE 0 END)"

RANKING_GAINS = f"""
WITH wp AS ({_WEIGHT_PIVOT}),
items AS (
  SELECT srch_id, prop_id, min(position) AS position, max(round({_SUM_TERMS}, 9)) AS score, max(random_bool) AS random_bool,
    max(CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END) AS grade
  FROM impressions CROSS JOIN wp WHERE prop_id IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY position NULLS LAST, prop_id) AS shown,
    row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, prop_id) AS model,
    row_number() OVER (PARTITION BY srch_id ORDER BY grade DESC) AS best
  FROM items
),
gains AS (
  SELECT srch_id, max(random_bool) AS random_bool, {_GAIN.format("shown")} AS shown, {_GAIN.format("model")} AS model, {_GAIN.format("best")} AS best
  FROM placed GROUP BY srch_id HAVING max(grade) > 0
)
SELECT 'shown' AS ordering, random_bool, count(*) AS searches, avg(shown / best) AS ndcg FROM gains GROUP BY random_bool
UNION ALL
SELECT 'model', random_bool, count(*), avg(model / best) FROM gains GROUP BY random_bool
"""

HOTEL_HISTORY = """
WITH showings AS (
  SELECT srch_id, prop_id, min(date_time) AS date_time, coalesce(bool_or(click_bool = 1), false) AS clicked, coalesce(bool_or(booking_bool = 1), false) AS booked
  FROM impressions WHERE prop_id IS NOT NULL GROUP BY srch_id, prop_id
),
counted AS (
  SELECT a.srch_id, a.prop_id, a.date_time, count(b.prop_id) AS prior_shown,
    count(b.prop_id) FILTER (WHERE b.clicked) AS prior_clicked, count(b.prop_id) FILTER (WHERE b.booked) AS prior_booked
  FROM showings a LEFT JOIN showings b ON a.prop_id = b.prop_id AND b.date_time < a.date_time
  GROUP BY a.srch_id, a.prop_id, a.date_time
)
SELECT *, CASE WHEN prior_shown > 0 THEN prior_booked / prior_shown END AS booking_rate FROM counted
"""

COLD_REQUEST_ANSWERS = """
WITH hotels AS (
  SELECT prop_id, count(DISTINCT srch_id) FILTER (WHERE booking_bool = 1) AS booked, count(DISTINCT srch_id) FILTER (WHERE click_bool = 1) AS clicked
  FROM impressions WHERE prop_id IS NOT NULL GROUP BY prop_id
),
cold AS (
  SELECT row_number() OVER () AS n, request_id, srch_id, coalesce(k, 5) AS k FROM rec_requests r
  WHERE NOT EXISTS (SELECT 1 FROM trainer_user_factors u WHERE u.srch_id = r.srch_id)
),
ranked AS (
  SELECT c.*, h.*, row_number() OVER (PARTITION BY n ORDER BY booked DESC, clicked DESC, prop_id) AS rank
  FROM cold c CROSS JOIN hotels h
  WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE i.srch_id = c.srch_id)
    OR (h.prop_id IN (SELECT o.prop_id FROM impressions o JOIN impressions i ON o.srch_destination_id = i.srch_destination_id WHERE i.srch_id = c.srch_id)
      AND NOT EXISTS (SELECT 1 FROM impressions i WHERE i.srch_id = c.srch_id AND i.prop_id = h.prop_id))
)
SELECT request_id, srch_id, rank, prop_id, booked, clicked FROM ranked WHERE rank <= k
"""


DESTINATION_DAYS = """
WITH searches AS (
  SELECT srch_destination_id, substr(date_time, 1, 10) AS day, srch_id, coalesce(bool_or(click_bool = 1), false) AS clicked,
    coalesce(bool_or(booking_bool = 1), false) AS booked, max(coalesce(gross_booking_usd, 0)) AS gross_usd
  FROM impressions WHERE srch_id IS NOT NULL GROUP BY ALL
)
SELECT srch_destination_id, day, count(*) AS searches, count(*) FILTER (WHERE clicked) AS clicked, count(*) FILTER (WHERE booked) AS booked, sum(gross_usd) AS gross_usd
FROM searches GROUP BY ALL
"""


NEWEST_MONTH_RATINGS = """
WITH offers AS (SELECT *, substr(date_time, 1, 7) AS month FROM impressions WHERE prop_id IS NOT NULL),
newest AS (SELECT max(month) AS month FROM offers),
scale AS (
  SELECT avg(prop_location_score2) AS location, nullif(stddev_pop(prop_location_score2), 0) AS location_sd,
         avg(prop_review_score) AS review, nullif(stddev_pop(prop_review_score), 0) AS review_sd,
         avg(promotional_flag) AS promotion, nullif(stddev_pop(promotional_flag), 0) AS promotion_sd,
         avg(prop_starrating) AS stars, nullif(stddev_pop(prop_starrating), 0) AS stars_sd
  FROM offers WHERE month < (SELECT month FROM newest)
)
SELECT srch_id, prop_id,
  4.0 * (coalesce(prop_location_score2, location) - location) / location_sd
  + 2.0 * (coalesce(promotional_flag, promotion) - promotion) / promotion_sd
  + (coalesce(prop_review_score, review) - review) / review_sd
  + (coalesce(prop_starrating, stars) - stars) / stars_sd AS rating
FROM offers CROSS JOIN scale WHERE month = (SELECT month FROM newest)
"""


PRICE_BARGAINS = """
WITH offers AS (
  SELECT srch_id, prop_id, min(price_usd) AS price, min(date_time) AS moment
  FROM impressions WHERE prop_id IS NOT NULL AND price_usd > 0 GROUP BY ALL
), past AS (
  SELECT *, count(*) OVER earlier AS prior_offers, avg(ln(price)) OVER earlier AS usual
  FROM offers WINDOW earlier AS (PARTITION BY prop_id ORDER BY moment GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT srch_id, prop_id, price, count(*) OVER (PARTITION BY srch_id) AS hotels,
  rank() OVER (PARTITION BY srch_id ORDER BY price) AS price_rank,
  price / median(price) OVER (PARTITION BY srch_id) AS list_ratio, prior_offers, price / exp(usual) AS usual_ratio
FROM past
"""

SIMILAR_HOTELS = """
WITH counted AS (
  SELECT guest_id, prop_id, rating FROM guest_ratings WHERE prop_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY guest_id, prop_id ORDER BY rated_at DESC, rating_id DESC) = 1
), deviations AS (
  SELECT guest_id, prop_id, round(rating - avg(rating) OVER (PARTITION BY guest_id), 9) AS off FROM counted
), sizes AS (SELECT prop_id, sum(off * off) AS size FROM deviations GROUP BY ALL), pairs AS (
  SELECT a.prop_id, b.prop_id AS similar_prop_id, sum(a.off * b.off) AS both_off, count(*) AS guests
  FROM deviations a JOIN deviations b ON a.guest_id = b.guest_id AND a.prop_id <> b.prop_id GROUP BY ALL
), scored AS (
  SELECT p.prop_id, similar_prop_id, guests, CASE WHEN a.size * b.size > 0 THEN round(both_off / sqrt(a.size * b.size), 9) ELSE 0 END AS similarity
  FROM pairs p JOIN sizes a ON p.prop_id = a.prop_id JOIN sizes b ON p.similar_prop_id = b.prop_id
)
SELECT prop_id, row_number() OVER (PARTITION BY prop_id ORDER BY similarity DESC, similar_prop_id) AS rank, similar_prop_id, similarity, guests
FROM scored WHERE similarity > 0 QUALIFY rank <= 5
"""

SHOWN_HOTELS = """
SELECT srch_id, prop_id, min(date_time) AS first_shown, min(position) AS position,
  max(CASE WHEN click_bool = 1 THEN 1 ELSE 0 END) AS clicked, max(CASE WHEN booking_bool = 1 THEN 1 ELSE 0 END) AS booked
FROM impressions WHERE prop_id IS NOT NULL GROUP BY ALL
"""


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "feature_view": FEATURE_VIEW,
        "correlation_screen": CORRELATION_WITH_BOOKING,
        "encode_sparse": SPARSE_FEATURE_ROWS,
        "split_sizes": SPLIT_SIZES,
        "average_weights": AVERAGED_WEIGHTS,
        "classify_probabilities": CLASSES_OF_FEATURE_ROWS,
        "accuracy": ACCURACY_OF_AVERAGED_MODEL,
        "confusion_matrix": CONFUSION_CELLS,
        "class_error": CLASS_ERRORS,
        "misclassification_rate": MISCLASSIFICATION,
        "roc_curve": ROC_POINTS,
        "roc_auc": ROC_AREA,
        "evaluate_fixed_linear_model": FIXED_MODEL_EVALUATION,
        "parse_features": PARSED_SPARSE_ENTRIES,
        "libsvm_to_sparse_rows": SPARSE_ROWS,
        "recode_labels": RECODED_LABELS,
        "add_bias": SPARSE_ROWS_WITH_INTERCEPT,
        "explode_features": LONG_SPARSE_ENTRIES,
        "join_model_weights": LONG_ENTRIES_WITH_WEIGHTS,
        "sigmoid_margin": SPARSE_MARGINS,
        "predict_logistic": SPARSE_PREDICTIONS,
        "join_actuals": ACTUALS_BESIDE_PREDICTIONS,
        "sparse_row_count": SPARSE_ROW_COUNTS,
        "holdout_complement": HOLDOUT_ROWS,
        "load_sparse_rows_tsv": SPARSE_ROWS_READ_BACK,
        "load_impressions_csv": LOADED_DROP_ROWS,
        "overwrite_impressions_table": DROP_ROWS_WITHOUT_POSITION,
        "append_impression_drops": LOADED_DROP_ROWS,
        "load_feature_csv": LOADED_FEATURE_ROWS,
        "sentinel_to_null": FEATURE_FIELDS_WITH_NULLS,
        "cast_columns": CAST_FEATURE_FIELDS,
        "prepare_glm_input": GLM_INPUT_FROM_FILES,
        "design_matrix": DESIGN_ROWS,
        "assign_row_ids": NUMBERED_IMPRESSIONS,
        "union_export_parts": ALL_LINES,
        "filter_known_hotels": KNOWN_HOTEL_ROWS,
        "impute_scores": IMPUTED_SCORES,
        "zscore_attributes": ZSCORES,
        "weighted_rating": RATING_ROWS,
        "rating_range": RATING_STATS,
        "global_mean_rating": GLOBAL_MEAN_RATING,
        "bias_baseline_errors": BIAS_BASELINE,
        "average_trainer_factors": AVERAGED_FACTOR_MODELS,
        "export_factor_model": SHARED_INDEX_MODEL,
        "predict_ratings": PREDICTED_RATINGS,
        "rating_errors": RATING_ERRORS,
        "evaluate_factor_model": FACTOR_MODEL_EVALUATION,
        "exclude_seen_items": UNSEEN_CANDIDATES,
        "candidate_pairs": SCORED_CANDIDATE_PAIRS,
        "top_k_scores": TOP_PREDICTED_PER_SEARCH,
        "recommend_top_k": TOP_UNSEEN_PER_SEARCH,
        "recommend_for_requests": TOP_UNSEEN_PER_REQUEST,
        "evaluate_search_ranking": RANKING_GAINS,
        "hotel_history_features": HOTEL_HISTORY,
        "recommend_cold_requests": COLD_REQUEST_ANSWERS,
        "stream_load_impressions": ALL_LOG_ROWS,
        "stream_score_impressions": STREAM_SCORED_ROWS,
        "stream_global_mean_rating": GLOBAL_MEAN_RATING,
        "stream_destination_days": DESTINATION_DAYS,
        "stream_shown_hotels": SHOWN_HOTELS,
        "price_bargains": PRICE_BARGAINS,
        "rate_newest_month": NEWEST_MONTH_RATINGS,
        "similar_hotels": SIMILAR_HOTELS,
        "stream_recommend_requests": TOP_UNSEEN_PER_REQUEST,
    }
