"""Reference SQL for the report jobs, as plain DuckDB statements.

Each constant states, in SQL over the input tables (registered as views under
their own names), the exact result of the job of the same name in
``riskline.plans.jobs``.  The tests run both and compare; the SQL is a
specification, not an execution path.  Jobs whose output depends on a fit or
is only bounded (approximate medians, split membership) have no entry.

Dates and days are derived from epoch microseconds, so the results do not
depend on the session time zone of either engine.
"""
from __future__ import annotations

from riskline.functions.parsing import DECIMAL_PATTERN
from riskline.spec import FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

_DAY_US = "86400000000"


def _parse(c: str) -> str:
    """Plain decimal text to a finite double, else NULL."""
    t = f"trim({c}, ' ')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') AND isfinite({v}) THEN {v} END)"


def _site(c: str = "site_code") -> str:
    return f"upper(trim({c}, ' '))"


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / {_DAY_US}) AS INTEGER))"


def _round4(x: str) -> str:
    return f"(round_even(({x}) * 10000.0, 0) / 10000.0)"


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def _union_long(source: str, cols: list[str], keep: str, value=lambda c: c) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {keep}, '{c}' AS feature, {value(c)} AS value FROM {source}" for c in cols)


_CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn
    FROM screenings s) WHERE rn = 1)"""

_CLEAN = _CURRENT + f""",
clean AS (
  SELECT record_id, patient_id, {_site()} AS site_code, visit_date, received_at,
         {", ".join(f"{_parse(f)} AS {f}" for f in FEATURES)},
         TRY_CAST(trunc({_parse('biopsy')}) AS INTEGER) AS label
  FROM cur WHERE {_parse('biopsy')} IS NOT NULL)"""

_CLEAN_LONG = _CLEAN + f""",
long AS ({_union_long('clean', FEATURES, 'site_code')})"""

INTAKE_CLEAN_SQL = f"WITH {_CLEAN}\nSELECT * FROM clean"

INTAKE_QUARANTINE_SQL = f"""WITH {_CURRENT}
SELECT record_id, {_site()} AS site_code, received_at, batch_id, line_no, biopsy AS biopsy_raw,
       CASE WHEN trim(biopsy, ' ') = '?' THEN 'pending' ELSE 'bad_label' END AS reason
FROM cur WHERE {_parse('biopsy')} IS NULL"""

FEATURE_PARSE_FAILURES_SQL = f"""WITH long AS (
{_union_long('screenings', FEATURES + ['biopsy'], _site() + ' AS site')})
SELECT site, feature AS column_name, value AS raw_value, count(*) AS rows
FROM long WHERE {_parse('value')} IS NULL AND value IS DISTINCT FROM '?'
GROUP BY ALL"""

RESEND_DUPLICATE_REPORT_SQL = """WITH latest AS (
  SELECT record_id, max(received_at) AS mx FROM screenings GROUP BY record_id),
d AS (SELECT DISTINCT * FROM screenings)
SELECT a.batch_id, a.rows, a.rows - b.drows AS repeats, b.superseded
FROM (SELECT batch_id, count(*) AS rows FROM screenings GROUP BY batch_id) a
JOIN (SELECT d.batch_id, count(*) AS drows, count(*) FILTER (WHERE d.received_at < l.mx) AS superseded
      FROM d JOIN latest l USING (record_id) GROUP BY d.batch_id) b USING (batch_id)"""

CORRECTION_AUDIT_SQL = f"""WITH v AS (
  SELECT DISTINCT record_id, received_at, {", ".join(f"{_parse(f)} AS {f}" for f in FEATURES)}
  FROM screenings),
p AS (
  SELECT *, lag(received_at) OVER w AS prev_at,
         {", ".join(f"lag({f}) OVER w AS prev_{f}" for f in FEATURES)}
  FROM v WINDOW w AS (PARTITION BY record_id ORDER BY received_at))
""" + "\nUNION ALL ".join(
    f"SELECT record_id, received_at, '{f}' AS feature, prev_{f} AS old_value, {f} AS new_value "
    f"FROM p WHERE prev_at IS NOT NULL AND prev_{f} IS DISTINCT FROM {f}" for f in FEATURES)

LATE_ARRIVAL_REPORT_SQL = f"""WITH f AS (
  SELECT record_id, arg_min(site_code, received_at) AS site_raw, arg_min(visit_date, received_at) AS vd,
         min(received_at) AS fr
  FROM screenings GROUP BY record_id),
d AS (
  SELECT {_site('site_raw')} AS site, CAST(date_trunc('month', vd) AS DATE) AS month,
         CAST(floor((epoch_us(fr) - CAST(vd - DATE '1970-01-01' AS BIGINT) * {_DAY_US}) / {_DAY_US}.0)
              AS INTEGER) AS delay
  FROM f)
SELECT site, month, count(*) AS records, count(*) FILTER (WHERE delay > 30) AS late,
       max(delay) AS max_delay_days
FROM d GROUP BY site, month"""

PENDING_LABEL_TURNAROUND_SQL = f"""WITH r AS (
  SELECT record_id, min(received_at) FILTER (WHERE trim(biopsy, ' ') = '?') AS pending_at,
         arg_min(site_code, received_at) AS site_raw
  FROM screenings GROUP BY record_id),
l AS (
  SELECT s.record_id, min(s.received_at) AS labelled_at
  FROM screenings s JOIN r USING (record_id)
  WHERE {_parse('s.biopsy')} IS NOT NULL AND s.received_at > r.pending_at
  GROUP BY s.record_id),
t AS (
  SELECT {_site('site_raw')} AS site, (epoch_us(labelled_at) - epoch_us(pending_at)) / {_DAY_US}.0 AS turnaround,
         pending_at
  FROM r LEFT JOIN l USING (record_id))
SELECT site, count(pending_at) AS pending, count(turnaround) AS resolved, median(turnaround) AS median_days,
       max(turnaround) AS max_days
FROM t GROUP BY site"""

PATIENT_HISTORY_SQL = f"""WITH {_CLEAN}
SELECT patient_id, count(*) AS records, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       list_sort(list(DISTINCT site_code)) AS sites, bool_or(label = 1) AS ever_positive,
       first(label ORDER BY visit_date DESC, record_id DESC) AS last_label
FROM clean GROUP BY patient_id"""

SITE_MONTH_POSITIVE_RATE_SQL = f"""WITH {_CLEAN}
SELECT site_code, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM clean GROUP BY ALL"""

DATASET_PROFILE_SQL = f"""WITH {_CLEAN}
SELECT site_code, count(*) AS rows, {len(FEATURES)} AS features, count(DISTINCT patient_id) AS patients
FROM clean GROUP BY ROLLUP (site_code)"""

_CLASS_COUNTS = f"""{_CLEAN},
per AS (
  SELECT site_code, label, count(*) AS rows FROM clean GROUP BY site_code, label
  UNION ALL SELECT NULL, label, count(*) FROM clean GROUP BY label)"""

CLASS_DISTRIBUTION_SQL = f"""WITH {_CLASS_COUNTS}
SELECT site_code, label, rows, rows / sum(rows) OVER (PARTITION BY site_code) AS share,
       CAST(row_number() OVER (PARTITION BY site_code ORDER BY rows DESC, label) AS INTEGER) AS rank
FROM per"""

STRATIFIED_SPLIT_SIZES_SQL = f"""WITH {_CLASS_COUNTS},
q AS (
  SELECT *, CAST(ceil(CAST(0.2 AS DECIMAL(18, 6)) * n) AS BIGINT) AS n_test FROM (
    SELECT *, sum(rows) OVER (PARTITION BY site_code) AS n FROM per)),
b AS (
  SELECT *, n - n_test AS n_train, (rows * (n - n_test)) // n AS base,
         rows * (n - n_test) - ((rows * (n - n_test)) // n) * n AS rem FROM q),
o AS (
  SELECT *, n_train - sum(base) OVER (PARTITION BY site_code) AS spare,
         row_number() OVER (PARTITION BY site_code ORDER BY rem DESC, label) AS ord FROM b)
SELECT site_code, label, CAST(base + CASE WHEN ord <= spare THEN 1 ELSE 0 END AS BIGINT) AS train_rows,
       CAST(rows - base - CASE WHEN ord <= spare THEN 1 ELSE 0 END AS BIGINT) AS test_rows
FROM o"""

FEATURE_MEDIANS_SQL = f"""WITH {_CLEAN_LONG}
SELECT site_code, feature, coalesce(median(value), 0.0) AS median, count(value) AS present
FROM long GROUP BY GROUPING SETS ((site_code, feature), (feature))"""

STANDARD_SCALE_STATS_SQL = f"""WITH {_CLEAN_LONG},
med AS (
  SELECT site_code, feature, coalesce(median(value), 0.0) AS median
  FROM long GROUP BY GROUPING SETS ((site_code, feature), (feature))),
filled AS (
  SELECT l.site_code, l.feature, coalesce(l.value, m.median) AS v
  FROM long l JOIN med m ON m.site_code = l.site_code AND m.feature = l.feature
  UNION ALL
  SELECT NULL, l.feature, coalesce(l.value, m.median)
  FROM long l JOIN med m ON m.site_code IS NULL AND m.feature = l.feature)
SELECT site_code, feature, avg(v) AS center,
       CASE WHEN min(v) = max(v) THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM filled GROUP BY site_code, feature"""

BALANCED_WEIGHTS_SQL = f"""WITH {_CLASS_COUNTS}
SELECT site_code, label, rows,
       sum(rows) OVER (PARTITION BY site_code) / (count(*) OVER (PARTITION BY site_code) * rows) AS weight
FROM per"""

FEATURE_MISSING_PROFILE_SQL = f"""WITH {_CLEAN_LONG}
SELECT site_code, feature, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_share
FROM long GROUP BY site_code, feature"""

FEATURE_MANIFEST_CHECK_SQL = """WITH cat AS (
  SELECT list(feature) AS known, list(feature ORDER BY position) FILTER (WHERE fallback) AS fb
  FROM feature_catalog),
r AS (
  SELECT run_id, features, CASE WHEN len(features) > 0 THEN features ELSE fb END AS listed, known
  FROM training_runs, cat),
u AS (
  SELECT run_id,
         list_filter(listed, lambda x, i: list_contains(known, x) AND list_position(listed, x) = i) AS used,
         list_filter(features, lambda x: NOT list_contains(known, x)) AS unknown
  FROM r)
SELECT run_id, used, unknown, CAST(len(used) AS INTEGER) AS n_used, len(used) >= 4 AS valid FROM u"""

_SCORES = """scores AS (SELECT DISTINCT run_id, model, model_order, record_id, label, probability FROM model_scores),
swept AS (
  SELECT s.*, unnest(r.thresholds) AS threshold FROM scores s JOIN training_runs r USING (run_id))"""

_VALID = "(probability IS NOT NULL AND NOT isnan(probability))"

THRESHOLD_SWEEP_SQL = f"""WITH {_SCORES}
SELECT run_id, model, record_id, threshold, label, probability,
       CAST(probability >= threshold AS INTEGER) AS predicted
FROM swept WHERE {_VALID}"""

_COUNTS = f"""{_SCORES},
counts AS (
  SELECT run_id, model, threshold, min(model_order) AS model_order,
         count(*) FILTER (WHERE {_VALID} AND label = 0 AND probability < threshold) AS tn,
         count(*) FILTER (WHERE {_VALID} AND label = 0 AND probability >= threshold) AS fp,
         count(*) FILTER (WHERE {_VALID} AND label = 1 AND probability < threshold) AS fn,
         count(*) FILTER (WHERE {_VALID} AND label = 1 AND probability >= threshold) AS tp,
         count(*) FILTER (WHERE NOT {_VALID}) AS skipped
  FROM swept GROUP BY run_id, model, threshold)"""

CONFUSION_COUNTS_SQL = f"""WITH {_COUNTS}
SELECT run_id, model, threshold, tn, fp, fn, tp, skipped FROM counts"""

_METRICS = f"""{_COUNTS},
cmp AS (
  SELECT run_id, model, model_order, threshold,
         {_round4(_ratio('tp + tn', 'tn + fp + fn + tp'))} AS accuracy,
         {_round4(_ratio('tp', 'tp + fp'))} AS precision,
         {_round4(_ratio('tp', 'tp + fn'))} AS recall,
         {_round4(_ratio('2 * tp', '2 * tp + fp + fn'))} AS f1,
         tn, fp, fn, tp
  FROM counts)"""

EVALUATE_RUNS_SQL = f"WITH {_METRICS}\nSELECT * FROM cmp"

_POOL = f"""{_METRICS},
tiered AS (
  SELECT c.*, r.accuracy_floors AS floors,
         coalesce(nullif(list_position(list_transform(r.accuracy_floors, lambda f: c.accuracy >= f), true), 0),
                  len(r.accuracy_floors) + 1) AS tier
  FROM cmp c JOIN training_runs r USING (run_id)),
pool AS (
  SELECT *, CASE WHEN tier <= len(floors) THEN floors[tier] END AS floor
  FROM (SELECT *, min(tier) OVER (PARTITION BY run_id) AS best_tier FROM tiered) WHERE tier = best_tier)"""

ACCURACY_FLOOR_SQL = f"""WITH {_POOL}
SELECT run_id, model, threshold, accuracy, f1, floor FROM pool"""

_WINNERS = f"""{_POOL},
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, recall DESC, precision DESC,
                                 accuracy DESC, model_order, threshold) AS rk
    FROM pool) WHERE rk = 1),
summary AS (
  SELECT w.run_id, w.model AS best_model, w.threshold, w.accuracy, w.precision, w.recall, w.f1,
         [[w.tn, w.fp], [w.fn, w.tp]] AS confusion_matrix, r.features, w.tn, w.fp, w.fn, w.tp
  FROM win w JOIN training_runs r USING (run_id))"""

SELECT_RUNS_BEST_SQL = f"""WITH {_WINNERS}
SELECT run_id, best_model, threshold, accuracy, precision, recall, f1, confusion_matrix, features FROM summary"""

LEADERBOARD_SQL = f"""WITH {_METRICS}
SELECT run_id, CAST(rank AS INTEGER) AS rank, model, threshold, accuracy, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, recall DESC, accuracy DESC,
                               model_order, threshold) AS rank
  FROM cmp) WHERE rank <= 15"""

MODEL_WIN_COUNTS_SQL = f"""WITH {_WINNERS}
SELECT best_model, threshold, count(*) AS runs, avg(f1) AS mean_f1 FROM summary GROUP BY ALL"""

LATEST_RUN_PER_SITE_SQL = f"""WITH {_WINNERS}
SELECT site_code, run_id, created_at, best_model, threshold, f1 FROM (
  SELECT r.site_code, r.run_id, r.created_at, s.best_model, s.threshold, s.f1,
         row_number() OVER (PARTITION BY r.site_code ORDER BY r.created_at DESC, r.run_id DESC) AS rk
  FROM training_runs r JOIN summary s USING (run_id) WHERE r.status = 'completed') WHERE rk = 1"""

CONFUSION_TABLE_SQL = f"""WITH {_WINNERS}
SELECT run_id, 'Actual Low Risk' AS actual, tn AS predicted_low_risk, fp AS predicted_high_risk FROM summary
UNION ALL
SELECT run_id, 'Actual High Risk', fn, tp FROM summary"""


def _metric_text(c: str) -> str:
    return f"coalesce(rtrim(rtrim(printf('%.4f', {c}), '0'), '.'), 'N/A')"


REVIEW_RUN_REPORT_SQL = f"""WITH {_WINNERS},
rows AS (
  SELECT run_id, 'Actual Low Risk' AS actual, 0 AS i FROM training_runs
  UNION ALL SELECT run_id, 'Actual High Risk', 1 FROM training_runs)
SELECT x.run_id, x.actual, coalesce(s.best_model, 'Not available') AS best_model,
       {_metric_text('s.accuracy')} AS accuracy, {_metric_text('s.precision')} AS precision,
       {_metric_text('s.recall')} AS recall, {_metric_text('s.f1')} AS f1,
       CASE WHEN x.i = 0 THEN s.tn ELSE s.fn END AS predicted_low_risk,
       CASE WHEN x.i = 0 THEN s.fp ELSE s.tp END AS predicted_high_risk
FROM rows x LEFT JOIN summary s USING (run_id)"""

COMPARISON_EXPORT_SQL = f"""WITH {_METRICS}
SELECT run_id, model, threshold, accuracy, precision, recall, f1 FROM cmp"""


def _band(p: str, t: str) -> str:
    return (f"(CASE WHEN {p} IS NULL OR isnan({p}) THEN NULL WHEN {p} < {t} THEN 'Low Risk' "
            f"WHEN {p} < 0.60 THEN 'Moderate Risk' ELSE 'High Risk' END)")


SCORE_BAND_COUNTS_SQL = f"""WITH s AS (SELECT DISTINCT run_id, model, record_id, label, probability FROM model_scores)
SELECT run_id, model, {_band('probability', '0.35')} AS band, count(*) AS records,
       count(*) FILTER (WHERE label = 1) AS positives
FROM s GROUP BY ALL"""

_SLIDER = ", ".join(f"({t})" for t in ["0.10", "0.15", "0.20", "0.25", "0.30", "0.35", "0.40", "0.45", "0.50",
                                       "0.55", "0.60", "0.65", "0.70", "0.75", "0.80", "0.85", "0.90"])

THRESHOLD_SENSITIVITY_SQL = f"""WITH s AS (
  SELECT DISTINCT run_id, model, record_id, label, probability FROM model_scores WHERE {_VALID}),
t AS (SELECT CAST(x AS DOUBLE) AS threshold FROM (VALUES {_SLIDER}) v(x)),
c AS (
  SELECT run_id, model, threshold,
         count(*) FILTER (WHERE probability >= threshold) AS predicted_positive,
         count(*) FILTER (WHERE label = 0 AND probability < threshold) AS tn,
         count(*) FILTER (WHERE label = 0 AND probability >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND probability >= threshold) AS tp
  FROM s, t GROUP BY run_id, model, threshold)
SELECT run_id, model, threshold, predicted_positive, tp, {_round4(_ratio('tp', 'tp + fn'))} AS recall,
       {_round4(_ratio('tp + tn', 'tn + fp + fn + tp'))} AS accuracy
FROM c"""

SCORE_QUALITY_CHECK_SQL = """WITH b AS (
  SELECT run_id, model, count(*) AS rows, count(*) FILTER (WHERE probability IS NULL) AS null_probability,
         count(*) FILTER (WHERE isnan(probability)) AS nan_probability,
         count(*) FILTER (WHERE NOT isnan(probability) AND (probability < 0 OR probability > 1)) AS out_of_range
  FROM model_scores GROUP BY run_id, model),
d AS (SELECT run_id, model, count(*) AS drows FROM (SELECT DISTINCT * FROM model_scores) GROUP BY run_id, model),
u AS (
  SELECT run_id, model, count(*) AS unknown_record FROM (SELECT DISTINCT run_id, model, record_id FROM model_scores) m
  WHERE NOT EXISTS (SELECT 1 FROM screenings s WHERE s.record_id = m.record_id) GROUP BY run_id, model)
SELECT b.run_id, b.model, b.rows, b.rows - d.drows AS repeats, b.null_probability, b.nan_probability,
       b.out_of_range, coalesce(u.unknown_record, 0) AS unknown_record,
       coalesce(r.status <> 'completed', true) AS run_not_completed
FROM b JOIN d USING (run_id, model) LEFT JOIN u USING (run_id, model) LEFT JOIN training_runs r USING (run_id)"""

_PARAMS = "params AS (SELECT DISTINCT * FROM model_params)"

LINEAR_IMPORTANCE_SQL = f"""WITH {_PARAMS}
SELECT run_id, feature, position, abs(coefficient) AS importance,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY abs(coefficient) DESC NULLS LAST, position) AS INTEGER)
         AS rank
FROM params WHERE model = 'logistic_regression'"""

TREE_IMPORTANCE_SQL = f"""WITH {_PARAMS},
s AS (
  SELECT run_id, model, feature, position,
         CASE WHEN sum(importance) OVER (PARTITION BY run_id, model) = 0 THEN NULL
              ELSE importance / sum(importance) OVER (PARTITION BY run_id, model) END AS share
  FROM params WHERE model IN ('random_forest', 'extra_trees', 'gradient_boosting'))
SELECT *, CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY share DESC NULLS LAST, position) AS INTEGER)
  AS rank FROM s"""

_RANKED = f"""{_WINNERS},
{_PARAMS},
manifest AS (
  SELECT run_id, best_model, unnest(features) AS feature, unnest(generate_series(1, len(features))) AS position
  FROM summary),
ranked AS (
  SELECT m.run_id, m.feature, CASE WHEN p.model <> 'svm' THEN p.importance END AS importance,
         CAST(row_number() OVER (PARTITION BY m.run_id ORDER BY
              CASE WHEN p.model <> 'svm' THEN p.importance END DESC NULLS LAST, m.position) AS INTEGER) AS rank
  FROM manifest m LEFT JOIN params p ON p.run_id = m.run_id AND p.model = m.best_model AND p.feature = m.feature)"""

RANK_IMPORTANCE_SQL = f"WITH {_RANKED}\nSELECT run_id, feature, importance, rank FROM ranked"

AVAILABLE_IMPORTANCE_SQL = f"""WITH {_RANKED}
SELECT run_id, feature, importance, rank FROM ranked WHERE importance IS NOT NULL"""

FEATURE_TOP_IMPORTANCE_SQL = f"""WITH {_PARAMS},
r AS (
  SELECT model, feature, row_number() OVER (PARTITION BY run_id, model ORDER BY importance DESC, position) AS rk
  FROM params WHERE importance IS NOT NULL),
t AS (SELECT model, feature, count(*) AS runs_top3 FROM r WHERE rk <= 3 GROUP BY model, feature),
s AS (SELECT model, feature, count(DISTINCT run_id) AS runs_seen FROM params GROUP BY model, feature)
SELECT model, feature, runs_top3, runs_seen FROM t JOIN s USING (model, feature)"""


def _model_value(f: str) -> str:
    if f in FLAG_FEATURES:
        return f"(CASE WHEN {f} = 'Yes' THEN 1.0 ELSE 0.0 END)"
    return (f"coalesce(CAST({f} AS DOUBLE), (SELECT coalesce(default_value, 0.0) FROM feature_catalog "
            f"WHERE feature = '{f}'))")


_REQUESTS = f"""req AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM score_requests) WHERE rn = 1),
req_long AS ({_union_long('req', FEATURES, 'request_id', _model_value)})"""

_VIOLATES = ("(c.kind <> 'flag' AND ((c.min_value IS NOT NULL AND x.value < c.min_value) OR "
             "(c.max_value IS NOT NULL AND x.value > c.max_value) OR (c.whole_number AND x.value <> floor(x.value))))")

_SCORED = f"""{_REQUESTS},
lr AS (
  SELECT p.run_id, p.feature, p.position, p.coefficient, coalesce(p.center, 0.0) AS center,
         CASE WHEN coalesce(p.scale, 0.0) = 0 THEN 1.0 ELSE p.scale END AS scale, p.intercept
  FROM (SELECT DISTINCT run_id, feature, position, coefficient, center, scale, intercept
        FROM model_params WHERE model = 'logistic_regression') p
  JOIN training_runs r ON r.run_id = p.run_id AND r.status = 'completed'),
z AS (
  SELECT q.request_id,
         coalesce(max(lr.intercept), 0.0) + sum(lr.coefficient * (coalesce(x.value, 0.0) - lr.center) / lr.scale) AS z,
         coalesce(list(lr.feature ORDER BY lr.position) FILTER (WHERE {_VIOLATES}), []) AS violations
  FROM req q JOIN lr ON lr.run_id = q.run_id
  LEFT JOIN req_long x ON x.request_id = q.request_id AND x.feature = lr.feature
  LEFT JOIN feature_catalog c ON c.feature = lr.feature
  GROUP BY q.request_id),
scored AS (
  SELECT q.request_id, q.run_id, q.site_code, q.requested_at, 1.0 / (1.0 + exp(-z.z)) AS probability,
         coalesce(q.threshold, 0.35) AS selected_threshold, z.violations
  FROM req q JOIN z USING (request_id)),
result AS (
  SELECT s.request_id, s.run_id, s.site_code, s.probability, {_round4('s.probability')} AS risk_probability,
         s.selected_threshold, {_band('s.probability', 's.selected_threshold')} AS risk_category,
         b.severity, b.recommendation, s.violations, s.requested_at
  FROM scored s LEFT JOIN band_messages b ON b.band = {_band('s.probability', 's.selected_threshold')})"""

BATCH_SCORE_REQUESTS_SQL = f"""WITH {_SCORED}
SELECT request_id, run_id, site_code, probability, risk_probability, selected_threshold, risk_category,
       severity, recommendation, violations
FROM result"""

REQUEST_ANSWER_AUDIT_SQL = f"""WITH req AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM score_requests) WHERE rn = 1),
long AS ({_union_long('req', FLAG_FEATURES, 'site_code', lambda f: f'CAST({f} AS VARCHAR)')})
SELECT site_code, feature, value AS answer, CASE WHEN value = 'Yes' THEN 1 ELSE 0 END AS encoded,
       count(*) AS requests
FROM long GROUP BY ALL"""

_INPUTS = f"""{_REQUESTS},
fb AS (SELECT list(feature ORDER BY position) FILTER (WHERE fallback) AS fb FROM feature_catalog),
man AS (
  SELECT q.request_id, CASE WHEN len(r.features) > 0 THEN r.features ELSE fb.fb END AS manifest
  FROM req q LEFT JOIN training_runs r USING (run_id), fb),
pos AS (
  SELECT request_id, unnest(manifest) AS feature, unnest(generate_series(1, len(manifest))) AS position FROM man),
inputs AS (
  SELECT p.request_id, p.feature, CAST(p.position AS INTEGER) AS position, coalesce(x.value, 0.0) AS value
  FROM pos p LEFT JOIN req_long x ON x.request_id = p.request_id AND x.feature = p.feature)"""

REQUEST_MODEL_INPUTS_SQL = f"WITH {_INPUTS}\nSELECT * FROM inputs"

REQUEST_INPUT_SUMMARY_SQL = f"""WITH {_INPUTS}
SELECT i.request_id, i.feature, i.position, coalesce(c.display_label, i.feature) AS label, i.value
FROM inputs i LEFT JOIN feature_catalog c USING (feature)"""

REQUEST_RANGE_VIOLATIONS_SQL = f"""WITH {_REQUESTS}
SELECT x.request_id, x.feature, x.value,
       CASE WHEN c.min_value IS NOT NULL AND x.value < c.min_value THEN 'below'
            WHEN c.max_value IS NOT NULL AND x.value > c.max_value THEN 'above'
            WHEN c.whole_number AND x.value <> floor(x.value) THEN 'fractional' END AS reason
FROM req_long x JOIN feature_catalog c USING (feature)
WHERE c.kind <> 'flag' AND (c.min_value IS NOT NULL OR c.max_value IS NOT NULL) AND {_VIOLATES}"""

REQUEST_RISK_DISPLAY_SQL = f"""WITH {_SCORED}
SELECT request_id, printf('%.2f%%', round_even(probability * 10000.0, 0) / 100.0) AS probability_text,
       printf('%d%%', CAST(round_even(selected_threshold * 100.0, 0) AS BIGINT)) AS threshold_text,
       least(greatest(probability, 0.0), 1.0) AS progress
FROM result"""

REQUEST_LATENCY_SQL = f"""WITH req AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM score_requests) WHERE rn = 1),
l AS (
  SELECT site_code, {_utc_date('requested_at')} AS day,
         (epoch_us(arrived_at) - epoch_us(requested_at)) / 1000000.0 AS lag
  FROM req)
SELECT site_code, day, count(*) AS requests, median(lag) AS median_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 86400) AS late
FROM l GROUP BY site_code, day"""

SITE_BAND_MIX_SQL = f"""WITH {_SCORED},
g AS (
  SELECT {_site()} AS site, CAST(date_trunc('month', {_utc_date('requested_at')}) AS DATE) AS month,
         risk_category, count(*) AS requests
  FROM result GROUP BY ALL)
SELECT *, requests / sum(requests) OVER (PARTITION BY site, month) AS share FROM g"""

PREDICTION_EXPORT_SQL = f"""WITH {_SCORED}
SELECT request_id, risk_probability, selected_threshold, risk_category, recommendation FROM result"""

# Job name -> reference SQL.

FILL_VALUE_DRIFT_SQL = f"""WITH {_CLEAN},
long AS ({_union_long('clean', FEATURES, 'site_code, received_at')}),
runs AS (SELECT run_id, site_code, created_at FROM training_runs WHERE status = 'completed'),
params AS (SELECT DISTINCT run_id, feature, fill_value FROM model_params WHERE model = 'logistic_regression'),
med AS (
  SELECT r.run_id, l.feature, median(l.value) AS m
  FROM runs r JOIN long l
    ON (r.site_code IS NULL OR l.site_code = r.site_code) AND l.received_at <= r.created_at
  GROUP BY r.run_id, l.feature)
SELECT p.run_id, p.feature, p.fill_value, coalesce(m.m, 0.0) AS current_median,
       coalesce(m.m, 0.0) - p.fill_value AS drift
FROM params p JOIN runs USING (run_id) LEFT JOIN med m ON m.run_id = p.run_id AND m.feature = p.feature"""


INTAKE_UPSERT_CURRENT_SQL = f"""WITH {_CURRENT}
SELECT * FROM cur"""

_JUDGED = f"""judged AS (
  SELECT DISTINCT run_id, model, record_id, label, probability FROM model_scores WHERE {_VALID} AND label IN (0, 1))"""

CALIBRATION_TABLE_SQL = f"""WITH {_JUDGED},
bounds AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS low),
b AS (
  SELECT *, CAST((SELECT count(*) FROM bounds WHERE low <= probability) AS INTEGER) AS bin
  FROM judged WHERE probability BETWEEN 0 AND 1)
SELECT run_id, model, bin, count(*) AS records, count(*) FILTER (WHERE label = 1) AS positives,
       avg(probability) AS mean_probability, count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate
FROM b GROUP BY run_id, model, bin"""

DISCRIMINATION_METRICS_SQL = f"""WITH {_JUDGED},
pairs AS (
  SELECT p.run_id, p.model, avg(CASE WHEN p.probability > n.probability THEN 1.0
                                     WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS auc
  FROM judged p JOIN judged n ON n.run_id = p.run_id AND n.model = p.model AND n.label = 0
  WHERE p.label = 1 GROUP BY ALL),
reached AS (
  SELECT p.run_id, p.model, p.record_id, count(*) FILTER (WHERE o.label = 1) / count(*) AS precision
  FROM judged p JOIN judged o ON o.run_id = p.run_id AND o.model = p.model AND o.probability >= p.probability
  WHERE p.label = 1 GROUP BY ALL),
ap AS (SELECT run_id, model, avg(precision) AS average_precision FROM reached GROUP BY ALL),
n AS (
  SELECT run_id, model, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         avg((probability - label) * (probability - label)) AS brier FROM judged GROUP BY ALL)
SELECT run_id, model, positives, negatives, auc, average_precision, brier
FROM n LEFT JOIN pairs USING (run_id, model) LEFT JOIN ap USING (run_id, model)"""

SUBGROUP_METRICS_SQL = f"""WITH {_WINNERS},
{_CURRENT},
{_JUDGED},
held AS (
  SELECT j.run_id, j.label, j.probability >= s.threshold AS hit, {_site('c.site_code')} AS site,
         CAST(CAST(floor({_parse('c.age')} / 10) * 10 AS BIGINT) AS VARCHAR) AS age
  FROM judged j JOIN summary s ON s.run_id = j.run_id AND s.best_model = j.model
  LEFT JOIN cur c ON c.record_id = j.record_id),
g AS (
  SELECT run_id, 'site' AS group_kind, site AS group_value, label, hit FROM held
  UNION ALL SELECT run_id, 'age', age, label, hit FROM held),
n AS (
  SELECT run_id, group_kind, group_value,
         count(*) FILTER (WHERE label = 0 AND NOT hit) AS tn, count(*) FILTER (WHERE label = 0 AND hit) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT hit) AS fn, count(*) FILTER (WHERE label = 1 AND hit) AS tp
  FROM g GROUP BY ALL)
SELECT *, {_round4(_ratio('tp', 'tp + fp'))} AS precision, {_round4(_ratio('tp', 'tp + fn'))} AS recall,
       {_round4(_ratio('2 * tp', '2 * tp + fp + fn'))} AS f1
FROM n"""

_EXAMS = ["hinselmann", "schiller", "citology"]

EXAM_ACCURACY_SQL = f"""WITH {_CURRENT},
r AS (
  SELECT {_site()} AS site_code, trunc({_parse('biopsy')}) AS label, {", ".join(f"trunc({_parse(e)}) AS {e}" for e in _EXAMS)}
  FROM cur),
long AS ({_union_long('r', _EXAMS, 'site_code, label')}),
n AS (
  SELECT site_code, feature AS exam,
         count(*) FILTER (WHERE label = 0 AND value = 0) AS tn, count(*) FILTER (WHERE label = 0 AND value = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND value = 0) AS fn, count(*) FILTER (WHERE label = 1 AND value = 1) AS tp,
         count(*) FILTER (WHERE value IS NULL OR value NOT IN (0, 1)) AS skipped
  FROM long WHERE label IN (0, 1) GROUP BY GROUPING SETS ((site_code, feature), (feature)))
SELECT *, {_round4(_ratio('tp + tn', 'tn + fp + fn + tp'))} AS accuracy, {_round4(_ratio('tp', 'tp + fp'))} AS precision,
       {_round4(_ratio('tp', 'tp + fn'))} AS recall, {_round4(_ratio('2 * tp', '2 * tp + fp + fn'))} AS f1
FROM n"""

SAVED_REPORT_REVIEW_SQL = f"""WITH {_RANKED},
c AS (SELECT run_id, count(*) AS n FROM cmp GROUP BY run_id),
i AS (
  SELECT run_id, count(importance) AS n, max(feature) FILTER (WHERE rank = 1) AS top FROM ranked GROUP BY run_id)
SELECT r.run_id, coalesce(c.n, 0) AS comparison_rows,
       CASE WHEN i.n IS NULL THEN 'missing' WHEN i.n = 0 THEN 'not available' ELSE 'available' END AS importance_status,
       coalesce(i.n, 0) AS importances, CASE WHEN i.n > 0 THEN i.top END AS top_feature
FROM training_runs r LEFT JOIN c USING (run_id) LEFT JOIN i USING (run_id)"""

_STORED_LOGISTIC = """stored AS (
  SELECT DISTINCT p.run_id, p.feature, p.position, p.fill_value, p.intercept, p.coefficient, p.center, p.scale,
         r.created_at, upper(trim(r.site_code, ' ')) AS run_site
  FROM model_params p JOIN training_runs r ON r.run_id = p.run_id AND r.status = 'completed'
  WHERE p.model = 'logistic_regression')"""

REQUEST_RISK_CONTRIBUTIONS_SQL = f"""WITH {_REQUESTS},
{_STORED_LOGISTIC},
c AS (
  SELECT q.request_id, s.feature, s.position, coalesce(x.value, 0.0) AS value,
         CASE WHEN s.scale <> 0 THEN s.coefficient * (coalesce(x.value, 0.0) - s.center) / s.scale END AS contribution
  FROM req q JOIN stored s USING (run_id) LEFT JOIN req_long x ON x.request_id = q.request_id AND x.feature = s.feature)
SELECT request_id, feature, value, contribution, CAST(row_number() OVER (
         PARTITION BY request_id ORDER BY contribution DESC NULLS LAST, position) AS INTEGER) AS rank
FROM c"""

SERVING_INPUT_DRIFT_SQL = f"""WITH {_CLEAN_LONG},
{_REQUESTS},
seen AS (
  SELECT {_site('q.site_code')} AS site_code, x.feature,
         CASE WHEN isnan(x.value) THEN coalesce(c.default_value, 0.0) ELSE x.value END AS v
  FROM req_long x JOIN req q USING (request_id) JOIN feature_catalog c ON c.feature = x.feature),
t AS (SELECT coalesce(site_code, '') AS site, feature, value FROM long UNION ALL SELECT '*', feature, value FROM long),
med AS (SELECT site, feature, coalesce(median(value), 0.0) AS median FROM t GROUP BY ALL),
both_sides AS (
  SELECT site, feature, coalesce(value, median) AS v, 1 AS trained, 0 AS served FROM t JOIN med USING (site, feature)
  UNION ALL SELECT site_code, feature, v, 0, 1 FROM seen
  UNION ALL SELECT '*', feature, v, 0, 1 FROM seen),
h AS (SELECT site, feature, v, sum(trained) AS t, sum(served) AS s FROM both_sides GROUP BY ALL),
c AS (
  SELECT *, sum(t) OVER w AS ct, sum(s) OVER w AS cs, sum(t) OVER g AS nt, sum(s) OVER g AS ns
  FROM h WINDOW g AS (PARTITION BY site, feature), w AS (PARTITION BY site, feature ORDER BY v))
SELECT nullif(site, '*') AS site_code, feature, CAST(max(nt) AS BIGINT) AS trained_rows, CAST(max(ns) AS BIGINT) AS served_rows,
       sum(v * t) / max(nt) AS trained_mean, sum(v * s) / max(ns) AS served_mean, max(abs(ct / nt - cs / ns)) AS drift
FROM c WHERE nt > 0 AND ns > 0 GROUP BY site, feature"""

_PENDING_FILL = _union_long("pend", FEATURES, "month, record_id", _parse)

PENDING_TRIAGE_SQL = f"""WITH {_STORED_LOGISTIC},
span AS (SELECT date_trunc('month', min(received_at)) AS a, date_trunc('month', max(received_at)) AS b FROM screenings),
months AS (SELECT CAST(unnest(generate_series(a + INTERVAL 1 MONTH, b + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
pend AS (
  SELECT * FROM (
    SELECT m.month, s.*, row_number() OVER (PARTITION BY m.month, s.record_id ORDER BY s.received_at DESC) AS rn
    FROM months m JOIN screenings s ON s.received_at < m.month)
  WHERE rn = 1 AND trim(biopsy, ' ') = '?'),
runs AS (SELECT DISTINCT run_id, created_at, run_site FROM stored),
picked AS (
  SELECT p.month, p.record_id, {_site('p.site_code')} AS site_code, p.received_at, r.run_id
  FROM pend p JOIN runs r ON r.run_site IS NULL OR r.run_site = {_site('p.site_code')}
  QUALIFY row_number() OVER (PARTITION BY p.month, p.record_id
                             ORDER BY r.run_site IS NULL, r.created_at DESC, r.run_id DESC) = 1),
x AS ({_PENDING_FILL}),
scored AS (
  SELECT k.*, z.p AS probability FROM picked k JOIN (
    SELECT k.month, k.record_id, CASE
        WHEN count(*) = count(s.intercept + s.coefficient + s.center + nullif(s.scale, 0))
        THEN 1 / (1 + exp(-(max(s.intercept) + sum(s.coefficient * (coalesce(x.value, s.fill_value) - s.center) / s.scale)))) END AS p
    FROM picked k JOIN stored s USING (run_id)
    LEFT JOIN x ON x.month = k.month AND x.record_id = k.record_id AND x.feature = s.feature GROUP BY ALL) z USING (month, record_id))
SELECT *, CAST(row_number() OVER (PARTITION BY month, site_code ORDER BY {_round4('probability')} DESC NULLS LAST,
                                  received_at, record_id) AS INTEGER) AS rank
FROM scored"""

REQUEST_OUTCOME_REVIEW_SQL = f"""WITH {_SCORED},
{_CLEAN},
o AS (
  SELECT r.request_id, r.run_id, r.risk_category, r.probability, (
    SELECT c.label FROM clean c WHERE c.patient_id = q.patient_id AND c.visit_date >= {_utc_date('q.requested_at')}
    ORDER BY c.visit_date, c.record_id LIMIT 1) AS outcome
  FROM result r JOIN req q USING (request_id))
SELECT run_id, risk_category, count(*) AS requests, count(*) FILTER (WHERE outcome IN (0, 1)) AS followed,
       count(*) FILTER (WHERE outcome = 1) AS positives,
       count(*) FILTER (WHERE outcome = 1) / nullif(count(*) FILTER (WHERE outcome IN (0, 1)), 0) AS positive_rate,
       avg(probability) FILTER (WHERE outcome IN (0, 1)) AS mean_probability
FROM o GROUP BY run_id, risk_category"""


REFERENCE_SQL: dict[str, str] = {
    "intake_clean": INTAKE_CLEAN_SQL,
    "intake_quarantine": INTAKE_QUARANTINE_SQL,
    "feature_parse_failures": FEATURE_PARSE_FAILURES_SQL,
    "resend_duplicate_report": RESEND_DUPLICATE_REPORT_SQL,
    "correction_audit": CORRECTION_AUDIT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "pending_label_turnaround": PENDING_LABEL_TURNAROUND_SQL,
    "patient_history": PATIENT_HISTORY_SQL,
    "site_month_positive_rate": SITE_MONTH_POSITIVE_RATE_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "stratified_split_sizes": STRATIFIED_SPLIT_SIZES_SQL,
    "feature_medians": FEATURE_MEDIANS_SQL,
    "standard_scale_stats": STANDARD_SCALE_STATS_SQL,
    "balanced_weights": BALANCED_WEIGHTS_SQL,
    "feature_missing_profile": FEATURE_MISSING_PROFILE_SQL,
    "feature_manifest_check": FEATURE_MANIFEST_CHECK_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "evaluate_runs": EVALUATE_RUNS_SQL,
    "accuracy_floor": ACCURACY_FLOOR_SQL,
    "select_runs_best": SELECT_RUNS_BEST_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "model_win_counts": MODEL_WIN_COUNTS_SQL,
    "latest_run_per_site": LATEST_RUN_PER_SITE_SQL,
    "confusion_table": CONFUSION_TABLE_SQL,
    "review_run_report": REVIEW_RUN_REPORT_SQL,
    "comparison_export": COMPARISON_EXPORT_SQL,
    "score_band_counts": SCORE_BAND_COUNTS_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "score_quality_check": SCORE_QUALITY_CHECK_SQL,
    "linear_importance": LINEAR_IMPORTANCE_SQL,
    "tree_importance": TREE_IMPORTANCE_SQL,
    "rank_importance": RANK_IMPORTANCE_SQL,
    "available_importance": AVAILABLE_IMPORTANCE_SQL,
    "feature_top_importance": FEATURE_TOP_IMPORTANCE_SQL,
    "batch_score_requests": BATCH_SCORE_REQUESTS_SQL,
    "request_answer_audit": REQUEST_ANSWER_AUDIT_SQL,
    "request_model_inputs": REQUEST_MODEL_INPUTS_SQL,
    "request_range_violations": REQUEST_RANGE_VIOLATIONS_SQL,
    "request_risk_display": REQUEST_RISK_DISPLAY_SQL,
    "request_input_summary": REQUEST_INPUT_SUMMARY_SQL,
    "request_latency": REQUEST_LATENCY_SQL,
    "site_band_mix": SITE_BAND_MIX_SQL,
    "prediction_export": PREDICTION_EXPORT_SQL,
    "fill_value_drift": FILL_VALUE_DRIFT_SQL,
    "intake_upsert_current": INTAKE_UPSERT_CURRENT_SQL,
    "calibration_table": CALIBRATION_TABLE_SQL,
    "discrimination_metrics": DISCRIMINATION_METRICS_SQL,
    "subgroup_metrics": SUBGROUP_METRICS_SQL,
    "exam_accuracy": EXAM_ACCURACY_SQL,
    "saved_report_review": SAVED_REPORT_REVIEW_SQL,
    "request_risk_contributions": REQUEST_RISK_CONTRIBUTIONS_SQL,
    "serving_input_drift": SERVING_INPUT_DRIFT_SQL,
    "pending_triage": PENDING_TRIAGE_SQL,
    "request_outcome_review": REQUEST_OUTCOME_REVIEW_SQL,
}
