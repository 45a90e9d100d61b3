"""Plain SQL statements of what the jobs return, for checking them on another engine.

The test suite runs these statements in DuckDB over the same Parquet tables
(registered as views under their table names) and compares the results with the
Spark jobs. They state each result directly and simply (window functions, joins on
whole categories, exact ``quantile_cont``), not the way the Spark jobs compute them.
``:period`` stands for the reporting month and is replaced by a date literal.

Ratios are formed in whole hundredths with integer division, which DuckDB does
exactly; percentiles are interpolated on doubles and then fixed to 3 places, which
recovers the exact value for inputs with 2 places.
"""

from __future__ import annotations

METRICS = ("revenue", "transactions", "sessions", "conv_rate", "aov")
TYPES = {
    "revenue": "DECIMAL(28,2)",
    "transactions": "BIGINT",
    "sessions": "BIGINT",
    "conv_rate": "DECIMAL(10,2)",
    "aov": "DECIMAL(20,2)",
}


def with_period(sql: str, period: str) -> str:
    return sql.replace(":period", f"DATE '{period}'")


# Month totals per domain, with the two ratios.
RATIOS_CTE = """
totals AS (
    SELECT domain,
           CAST(SUM(transactionrevenue) AS DECIMAL(28,2)) AS revenue,
           CAST(SUM(transactions) AS BIGINT) AS transactions,
           CAST(SUM(sessions) AS BIGINT) AS sessions,
           CAST(COUNT(*) AS BIGINT) AS n_rows
    FROM domain_facts
    WHERE date = :period
    GROUP BY domain
),
ratios AS (
    SELECT domain, revenue, transactions, sessions, n_rows,
           CAST(CAST(sign(transactions) * sign(sessions)
                     * ((2 * abs(CAST(transactions AS HUGEINT)) * 10000 + abs(CAST(sessions AS HUGEINT)))
                        // (2 * abs(CAST(NULLIF(sessions, 0) AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01
                AS DECIMAL(10,2)) AS conv_rate,
           CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * sign(transactions)
                     * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + abs(CAST(transactions AS HUGEINT)))
                        // (2 * abs(CAST(NULLIF(transactions, 0) AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01
                AS DECIMAL(20,2)) AS aov
    FROM totals
)"""

# The 8-column month metrics: usable category pairs right-joined to the ratios.
METRICS_CTE = RATIOS_CTE + """,
pairs AS (
    SELECT DISTINCT domain, CASE WHEN category IN ('null', '') THEN NULL ELSE category END AS category
    FROM domain_categories
    WHERE category IS NOT NULL
),
metrics AS (
    SELECT r.domain, p.category,
           CAST(COALESCE(r.revenue, 0) AS DECIMAL(28,2)) AS revenue,
           CAST(COALESCE(r.transactions, 0) AS BIGINT) AS transactions,
           CAST(COALESCE(r.sessions, 0) AS BIGINT) AS sessions,
           CAST(COALESCE(r.conv_rate, 0) AS DECIMAL(10,2)) AS conv_rate,
           CAST(COALESCE(r.aov, 0) AS DECIMAL(20,2)) AS aov,
           CASE WHEN p.domain IS NULL THEN 'right_only' ELSE 'both' END AS _merge
    FROM pairs p RIGHT JOIN ratios r ON p.domain = r.domain
)"""

DOMAIN_METRICS_SQL = "WITH " + METRICS_CTE + """
SELECT domain, category, revenue, transactions, sessions, conv_rate, aov, _merge FROM metrics"""


def _stat_columns(metric: str) -> str:
    t = TYPES[metric]
    d = f"CAST({metric} AS DOUBLE)"
    return f"""
           CAST(MAX({metric}) AS {t}) AS high_{metric},
           CAST(MIN({metric}) AS {t}) AS low_{metric},
           CAST(quantile_cont({d}, 0.5) AS DECIMAL(30,3)) AS median_{metric},
           CAST(quantile_cont({d}, 0.1) AS DECIMAL(30,3)) AS p10_{metric},
           CAST(quantile_cont({d}, 0.9) AS DECIMAL(30,3)) AS p90_{metric}"""


# Per-category statistics of the month metrics; NULL category is one group.
BENCH_CTE = """,
bench AS (
    SELECT category, CAST(COUNT(*) AS BIGINT) AS members,""" + ",".join(_stat_columns(m) for m in METRICS) + """
    FROM metrics
    GROUP BY category
),
ranked AS (
    SELECT *,""" + ",".join(
    f"""
           ROW_NUMBER() OVER (PARTITION BY category
                              ORDER BY {m} DESC, revenue DESC, domain ASC NULLS FIRST) AS rn_{m}"""
    for m in METRICS
) + """
    FROM metrics
),
leaders AS (
    SELECT category,""" + ",".join(
    f"""
           MAX(CASE WHEN rn_{m} = 1 THEN domain END) AS top_cat_{m}_domain""" for m in METRICS
) + """
    FROM ranked
    GROUP BY category
)"""

CATEGORY_BENCHMARKS_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT * FROM bench"""

CATEGORY_LEADERS_ALL_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT * FROM leaders"""

_PROFILE_PREFIX = (("high", "cat_high"), ("low", "cat_low"), ("median", "cat_median"),
                   ("p10", "cat_percentile_10"), ("p90", "cat_percentile_90"))

BANDS = """
           CASE WHEN m.aov >= 0 THEN
                CAST((CAST(m.aov * 100 AS BIGINT) // 2500) * 25 AS VARCHAR) || '-' ||
                CAST((CAST(m.aov * 100 AS BIGINT) // 2500) * 25 + 25 AS VARCHAR) END AS binned_aov,
           CASE WHEN m.conv_rate >= 0 THEN
                printf('%.2f-%.2f',
                       greatest(CAST(ceil(m.conv_rate * 2) AS BIGINT) - 1, 0) * 0.5,
                       greatest(CAST(ceil(m.conv_rate * 2) AS BIGINT) - 1, 0) * 0.5 + 0.5) END
                AS binned_conv_rate"""

TYPED_PROFILE_SELECT = """
SELECT m.domain, m.category, m.revenue, m.transactions, m.sessions, m.conv_rate, m.aov, m._merge,""" + ",".join(
    f"""
       b.{s}_{m} AS {p}_{m}""" for m in METRICS for s, p in _PROFILE_PREFIX
) + "," + ",".join(
    f"""
       l.top_cat_{m}_domain""" for m in METRICS
) + "," + BANDS + """
FROM metrics m
JOIN bench b ON m.category IS NOT DISTINCT FROM b.category
JOIN leaders l ON m.category IS NOT DISTINCT FROM l.category"""

TYPED_PROFILES_SQL = "WITH " + METRICS_CTE + BENCH_CTE + TYPED_PROFILE_SELECT


def _display(column: str, places: int) -> str:
    spec = "{:,.%df}" % places
    return f"format('{spec}', CAST(round_even({column}, {places}) AS DOUBLE))"


_WHOLE = ("revenue", "transactions", "sessions", "aov")

DOMAIN_PROFILES_SQL = "WITH " + METRICS_CTE + BENCH_CTE + ",\ntyped AS (" + TYPED_PROFILE_SELECT + """
)
SELECT domain, category,""" + ",".join(
    f"\n       {_display(c, 0)} AS {c}" if c != "conv_rate" else "\n       conv_rate"
    for c in METRICS
) + ",\n       _merge," + ",".join(
    f"\n       {_display(f'{p}_{m}', 2 if m == 'conv_rate' else 0)} AS {p}_{m}"
    for m in METRICS for _, p in _PROFILE_PREFIX
) + "," + ",".join(f"\n       top_cat_{m}_domain" for m in METRICS) + """,
       binned_aov, binned_conv_rate
FROM typed"""

FILTER_PERIOD_SQL = """
SELECT domain, date, transactionrevenue, transactions, sessions, source_file, loaded_at
FROM domain_facts WHERE date = :period"""

DOMAIN_TOTALS_SQL = "WITH " + RATIOS_CTE + """
SELECT domain, revenue, transactions, sessions, n_rows AS rows FROM ratios"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT domain, category FROM domain_categories WHERE category IS NOT NULL"""

ATTACH_CATEGORIES_SQL = "WITH " + RATIOS_CTE + """,
raw_pairs AS (SELECT DISTINCT domain, category FROM domain_categories WHERE category IS NOT NULL)
SELECT r.domain, p.category, r.revenue, r.transactions, r.sessions, r.conv_rate, r.aov,
       CASE WHEN p.domain IS NULL THEN 'right_only' ELSE 'both' END AS _merge
FROM raw_pairs p RIGHT JOIN ratios r ON p.domain = r.domain"""

CONVERSION_RATE_SQL = "WITH " + RATIOS_CTE + """
SELECT domain, transactions, sessions, conv_rate FROM ratios"""

AVERAGE_ORDER_VALUE_SQL = "WITH " + RATIOS_CTE + """
SELECT domain, revenue, transactions, aov FROM ratios"""

BAND_AOV_SQL = "WITH " + METRICS_CTE + """,
banded AS (SELECT m.domain, m.category, m.aov, m.conv_rate, """ + BANDS + """ FROM metrics m)
SELECT domain, category, aov, binned_aov FROM banded"""

BAND_CONVERSION_RATE_SQL = "WITH " + METRICS_CTE + """,
banded AS (SELECT m.domain, m.category, m.aov, m.conv_rate, """ + BANDS + """ FROM metrics m)
SELECT domain, category, conv_rate, binned_conv_rate FROM banded"""

FORMAT_WHOLE_SQL = "WITH " + METRICS_CTE + """
SELECT domain, category,""" + ",".join(f"\n       {_display(c, 0)} AS {c}" for c in _WHOLE) + """
FROM metrics"""

FORMAT_DECIMAL_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT category,""" + ",".join(
    f"\n       {_display(f'{s}_conv_rate', 2)} AS {p}_conv_rate" for s, p in _PROFILE_PREFIX
) + """
FROM bench"""

CATEGORY_LEADER_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT l.category, 'revenue' AS metric, l.top_cat_revenue_domain AS leader,
       CAST(b.high_revenue AS DECIMAL(28,2)) AS value
FROM leaders l JOIN bench b ON l.category IS NOT DISTINCT FROM b.category"""

CATEGORY_QUANTILES_SQL = "WITH " + METRICS_CTE + """,
long AS (""" + " UNION ALL".join(
    f"\n    SELECT category, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM metrics" for m in METRICS
) + """
)""" + " UNION ALL".join(
    f"""
SELECT category, metric, CAST({p} AS DOUBLE) AS p,
       CAST(quantile_cont(v, {p}) AS DECIMAL(30,3)) AS value, CAST(COUNT(*) AS BIGINT) AS members
FROM long GROUP BY category, metric""" for p in ("0.1", "0.5", "0.9")
)

ATTACH_LEADER_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT m.domain, m.category, m.revenue, m.sessions, l.top_cat_revenue_domain, l.top_cat_sessions_domain
FROM metrics m JOIN leaders l ON m.category IS NOT DISTINCT FROM l.category"""

REVENUE_SHARE_SQL = "WITH " + METRICS_CTE + """,
tot AS (SELECT category, CAST(SUM(revenue) AS DECIMAL(28,2)) AS category_revenue FROM metrics GROUP BY category)
SELECT m.domain, m.category, m.revenue, t.category_revenue,
       CASE WHEN t.category_revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(t.category_revenue AS DOUBLE) END
           AS share
FROM metrics m JOIN tot t ON m.category IS NOT DISTINCT FROM t.category"""

REVENUE_VS_MEDIAN_SQL = "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT m.domain, m.category, m.revenue, b.median_revenue AS cat_median_revenue, l.top_cat_revenue_domain
FROM metrics m
JOIN bench b ON m.category IS NOT DISTINCT FROM b.category
JOIN leaders l ON m.category IS NOT DISTINCT FROM l.category"""

UNCATEGORISED_DOMAINS_SQL = "WITH " + METRICS_CTE + """
SELECT domain, revenue, transactions, sessions,
       CASE WHEN _merge = 'right_only' THEN 'no_category_row' ELSE 'empty_text' END AS reason
FROM metrics WHERE category IS NULL"""

BAND_DISTRIBUTION_SQL = "WITH " + METRICS_CTE + """,
banded AS (SELECT m.category, """ + BANDS + """ FROM metrics m)
SELECT category, 'aov' AS band_kind, binned_aov AS band, CAST(COUNT(*) AS BIGINT) AS rows
FROM banded GROUP BY category, binned_aov
UNION ALL
SELECT category, 'conv_rate', binned_conv_rate, CAST(COUNT(*) AS BIGINT)
FROM banded GROUP BY category, binned_conv_rate"""

COUNTRY_BENCHMARKS_SQL = "WITH " + METRICS_CTE + """,
listed AS (
    SELECT DISTINCT domain, category, country FROM domain_categories
    WHERE country IS NOT NULL AND category IS NOT NULL AND domain IS NOT NULL
),
members AS (
    SELECT l.country, m.category, m.domain, m.revenue, m.conv_rate, m.aov
    FROM metrics m JOIN listed l ON m.domain = l.domain AND m.category = l.category
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY country, category ORDER BY revenue DESC, domain ASC) AS rn
    FROM members
)
SELECT country, category, CAST(COUNT(*) AS BIGINT) AS members,
       CAST(quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS DECIMAL(30,3)) AS median_revenue,
       CAST(quantile_cont(CAST(conv_rate AS DOUBLE), 0.1) AS DECIMAL(30,3)) AS p10_conv_rate,
       CAST(quantile_cont(CAST(conv_rate AS DOUBLE), 0.9) AS DECIMAL(30,3)) AS p90_conv_rate,
       CAST(quantile_cont(CAST(aov AS DOUBLE), 0.1) AS DECIMAL(30,3)) AS p10_aov,
       CAST(quantile_cont(CAST(aov AS DOUBLE), 0.9) AS DECIMAL(30,3)) AS p90_aov,
       MAX(CASE WHEN rn = 1 THEN domain END) AS top_revenue_domain
FROM ranked
GROUP BY country, category"""

METRIC_EXTENT_SQL = "WITH " + METRICS_CTE + """
SELECT CAST(MAX(aov) AS DECIMAL(20,2)) AS max_aov, CAST(MAX(conv_rate) AS DECIMAL(10,2)) AS max_conv_rate
FROM metrics"""

ORDER_BY_REVENUE_SQL = "WITH " + METRICS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, domain ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER)
           AS position,
       domain, category, revenue, transactions, sessions, conv_rate, aov, _merge
FROM metrics"""

ROUTE_PROMPT_SQL = "WITH " + METRICS_CTE + """
SELECT domain, category, CASE WHEN category IS NULL THEN 'standalone' ELSE 'peer' END AS route
FROM metrics"""

CHECK_TABLE_SQL = "WITH " + METRICS_CTE + """,
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS n,
             CAST(COUNT(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS nulls FROM metrics)
SELECT 'not_empty' AS "check", n AS observed, n > 0 AS passed FROM c
UNION ALL SELECT 'min_rows', n, n > 30000 FROM c
UNION ALL SELECT 'no_null_revenue', nulls, nulls = 0 FROM c
UNION ALL SELECT 'columns', CAST(8 AS BIGINT), TRUE FROM c"""

# Stored generation results with the reply text of each row.
REPLIES_CTE = """
replies AS (
    SELECT *,
           CASE WHEN json_valid(response)
                THEN json_extract_string(response, '$.choices[0].message.content') END AS description,
           CASE WHEN json_valid(response)
                THEN TRY_CAST(json_extract(response, '$.usage.total_tokens') AS BIGINT) END AS tokens
    FROM generation_log
),
latest AS (
    SELECT period, domain, category, route, description, finished_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY period, domain, category
                                     ORDER BY finished_at DESC, description ASC) AS rn
        FROM replies WHERE status = 'ok' AND description IS NOT NULL
    ) WHERE rn = 1
)"""

EXTRACT_COMPLETION_SQL = "WITH " + REPLIES_CTE + """
SELECT period, domain, category, request_hash, status, description FROM replies"""

LATEST_DESCRIPTIONS_SQL = "WITH " + REPLIES_CTE + """
SELECT * FROM latest"""

UNION_DESCRIPTIONS_SQL = "WITH " + REPLIES_CTE + """
SELECT period, domain, category, description FROM replies WHERE status = 'ok' AND description IS NOT NULL"""

GENERATION_FAILURES_SQL = "WITH " + REPLIES_CTE + """,
d AS (SELECT DISTINCT * FROM replies),
last AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, domain, category ORDER BY finished_at DESC, run_id ASC) AS rn
    FROM d
),
g AS (SELECT period, domain, category, CAST(COUNT(*) AS BIGINT) AS requests FROM d GROUP BY ALL)
SELECT l.period, l.domain, l.category, l.route, g.requests, l.status AS last_status,
       l.attempts AS last_attempts, l.error AS last_error
FROM last l
JOIN g ON l.period = g.period AND l.domain IS NOT DISTINCT FROM g.domain
      AND l.category IS NOT DISTINCT FROM g.category
WHERE l.rn = 1
  AND NOT EXISTS (SELECT 1 FROM latest x WHERE x.period = l.period AND x.domain IS NOT DISTINCT FROM l.domain
                  AND x.category IS NOT DISTINCT FROM l.category)"""

GENERATION_USAGE_SQL = "WITH " + REPLIES_CTE + """,
d AS (SELECT DISTINCT * FROM replies)
SELECT period, route,
       CAST(COUNT(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_rows,
       CAST(COUNT(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_rows,
       CAST(COUNT(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected_rows,
       CAST(COALESCE(SUM(tokens) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS total_tokens
FROM d GROUP BY period, route"""

RUN_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM generation_log),
g AS (
    SELECT run_id, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE status = 'ok') AS ok_rows,
           COUNT(*) FILTER (WHERE status = 'failed') AS failed_rows,
           COUNT(*) FILTER (WHERE status = 'rejected') AS rejected_rows,
           MAX(finished_at) AS last_finished_at
    FROM d GROUP BY run_id
)
SELECT r.run_id, r.trigger, r.requested_at,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS rows,
       CAST(COALESCE(g.ok_rows, 0) AS BIGINT) AS ok_rows,
       CAST(COALESCE(g.failed_rows, 0) AS BIGINT) AS failed_rows,
       CAST(COALESCE(g.rejected_rows, 0) AS BIGINT) AS rejected_rows,
       g.last_finished_at
FROM run_requests r LEFT JOIN g ON r.run_id = g.run_id"""

RUN_SUMMARY_SQL = "WITH " + REPLIES_CTE + """,
keys AS (SELECT DISTINCT period, domain, category FROM generation_log),
m AS (
    SELECT k.period,
           COUNT(*) FILTER (WHERE x.period IS NOT NULL) AS written,
           COUNT(*) FILTER (WHERE x.period IS NULL) AS failed
    FROM keys k LEFT JOIN latest x ON x.period = k.period AND x.domain IS NOT DISTINCT FROM k.domain
                                   AND x.category IS NOT DISTINCT FROM k.category
    GROUP BY k.period
),
t AS (SELECT period, MAX(finished_at) AS last_finished_at FROM generation_log GROUP BY period)
SELECT m.period, strftime(m.period, '%Y-%m') || '-descriptions.csv' AS export_name,
       CAST(m.written AS BIGINT) AS written, CAST(m.failed AS BIGINT) AS failed, t.last_finished_at,
       strftime(timezone('Europe/Berlin', t.last_finished_at), '%d/%m/%Y %H:%M') || ' - '
           || strftime(m.period, '%Y-%m') || '-descriptions.csv upload complete' AS notice
FROM m JOIN t ON m.period = t.period"""

CHECK_DESCRIPTIONS_SQL = "WITH " + REPLIES_CTE + """
SELECT period, route, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE length(description) <= 50) AS BIGINT) AS short,
       CAST(COUNT(*) FILTER (WHERE (route = 'peer' AND NOT contains(description, 'category'))
                              OR (route = 'standalone' AND contains(description, 'category'))) AS BIGINT)
           AS mismatch,
       COUNT(*) > 0
           AND COUNT(*) FILTER (WHERE length(description) <= 50) = 0
           AND COUNT(*) FILTER (WHERE (route = 'peer' AND NOT contains(description, 'category'))
                                 OR (route = 'standalone' AND contains(description, 'category'))) = 0 AS passed
FROM latest GROUP BY period, route"""

STALE_EXPORTS_SQL = "WITH " + REPLIES_CTE + """,
g AS (SELECT period, MAX(finished_at) AS last_generation FROM latest GROUP BY period),
a AS (SELECT period, MAX(event_time) AS last_data_arrival FROM fact_deliveries
      WHERE period IS NOT NULL GROUP BY period)
SELECT g.period, a.last_data_arrival, g.last_generation,
       COALESCE(a.last_data_arrival > g.last_generation, FALSE) AS stale
FROM g LEFT JOIN a ON g.period = a.period"""

RESUME_GENERATION_SQL = "WITH " + METRICS_CTE + "," + REPLIES_CTE + """
SELECT :period AS period, m.domain, m.category,
       CASE WHEN m.category IS NULL THEN 'standalone' ELSE 'peer' END AS route
FROM metrics m
WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.period = :period AND x.domain IS NOT DISTINCT FROM m.domain
                  AND x.category IS NOT DISTINCT FROM m.category)"""

REPORTING_PERIOD_SQL = """
SELECT run_id, run_date,
       COALESCE(period_override, CAST(date_trunc('month', run_date - INTERVAL 1 MONTH) AS DATE)) AS period
FROM run_requests"""

EXPORT_NAME_SQL = """
WITH p AS (
    SELECT run_id,
           COALESCE(period_override, CAST(date_trunc('month', run_date - INTERVAL 1 MONTH) AS DATE)) AS period
    FROM run_requests
)
SELECT run_id, period, strftime(period, '%Y-%m') || '-descriptions.csv' AS export_name FROM p"""

# Metrics of every month with first-day facts.
HISTORY_CTE = """
totals AS (
    SELECT domain, date AS period,
           CAST(SUM(transactionrevenue) AS DECIMAL(28,2)) AS revenue,
           CAST(SUM(transactions) AS BIGINT) AS transactions,
           CAST(SUM(sessions) AS BIGINT) AS sessions
    FROM domain_facts
    WHERE day(date) = 1
    GROUP BY domain, date
),
pairs AS (
    SELECT DISTINCT domain, CASE WHEN category IN ('null', '') THEN NULL ELSE category END AS category
    FROM domain_categories
    WHERE category IS NOT NULL
),
history AS (
    SELECT t.period, t.domain, p.category, CAST(COALESCE(t.revenue, 0) AS DECIMAL(28,2)) AS revenue
    FROM pairs p RIGHT JOIN totals t ON p.domain = t.domain
)"""

CATEGORY_LEADER_HISTORY_SQL = "WITH " + HISTORY_CTE + """,
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, category ORDER BY revenue DESC, domain ASC NULLS FIRST) AS rn
    FROM history
)
SELECT period, category, CAST(COUNT(*) AS BIGINT) AS members,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS category_revenue,
       MAX(CASE WHEN rn = 1 THEN domain END) AS top_domain,
       CAST(MAX(CASE WHEN rn = 1 THEN revenue END) AS DECIMAL(28,2)) AS top_revenue
FROM ranked GROUP BY period, category"""

MONTHLY_GROWTH_SQL = "WITH " + HISTORY_CTE + """
SELECT c.period, c.domain, c.category, c.revenue, p.revenue AS prev_revenue,
       CAST(c.revenue - p.revenue AS DECIMAL(29,2)) AS change,
       CAST(CAST(sign(CAST((c.revenue - p.revenue) * 100 AS HUGEINT)) * sign(CAST(p.revenue * 100 AS HUGEINT))
                 * ((2 * abs(CAST((c.revenue - p.revenue) * 100 AS HUGEINT)) * 10000
                     + abs(CAST(p.revenue * 100 AS HUGEINT)))
                    // (2 * abs(CAST(NULLIF(p.revenue, 0) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(12,2)) AS change_pct
FROM history c
JOIN history p ON c.domain IS NOT DISTINCT FROM p.domain AND c.category IS NOT DISTINCT FROM p.category
              AND c.period = CAST(p.period + INTERVAL 1 MONTH AS DATE)"""

FACT_ANOMALIES_SQL = """
WITH g AS (
    SELECT domain, date, transactionrevenue, transactions, sessions, source_file, loaded_at, COUNT(*) AS k
    FROM domain_facts GROUP BY ALL
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(k) AS BIGINT) AS rows,
       CAST(SUM(k) - COUNT(*) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(SUM(k) FILTER (WHERE day(date) <> 1), 0) AS BIGINT) AS off_day_rows,
       CAST(COALESCE(SUM(k) FILTER (WHERE domain IS NULL), 0) AS BIGINT) AS null_domain_rows,
       CAST(COALESCE(SUM(k) FILTER (WHERE transactionrevenue IS NULL OR transactions IS NULL OR sessions IS NULL), 0)
            AS BIGINT) AS null_metric_rows,
       CAST(COALESCE(SUM(k) FILTER (WHERE sessions = 0), 0) AS BIGINT) AS zero_session_rows,
       CAST(COALESCE(SUM(k) FILTER (WHERE transactionrevenue < 0), 0) AS BIGINT) AS negative_revenue_rows
FROM g GROUP BY 1"""

PERIOD_ARRIVALS_SQL = """
SELECT period, CAST(COUNT(DISTINCT file_key) AS BIGINT) AS data_files, CAST(COUNT(*) AS BIGINT) AS notices,
       CAST(COUNT(*) - COUNT(DISTINCT sequencer) AS BIGINT) AS repeated_notices,
       MIN(event_time) AS first_arrival, MAX(event_time) AS last_arrival,
       CAST(COUNT(DISTINCT file_key) FILTER (WHERE event_time >= CAST(period + INTERVAL 2 MONTH AS TIMESTAMPTZ))
            AS BIGINT) AS late_files
FROM fact_deliveries WHERE period IS NOT NULL GROUP BY period"""

SCAN_FACTS_SQL = """
SELECT domain, date, transactionrevenue, transactions, sessions, source_file, loaded_at FROM domain_facts"""

SCAN_CATEGORIES_SQL = """
SELECT domain, category, country FROM domain_categories"""

INGEST_FACTS_SQL = SCAN_FACTS_SQL + """
WHERE domain IS NOT NULL AND date IS NOT NULL
  AND NOT COALESCE(transactions < 0, FALSE) AND NOT COALESCE(sessions < 0, FALSE)"""

INGEST_CATEGORIES_SQL = """
SELECT DISTINCT domain, category, country FROM domain_categories"""

EXPORT_CSV_SQL = "WITH " + REPLIES_CTE + """
SELECT period, domain, category, description FROM latest"""

PUBLISH_MONTH_SQL = "WITH " + REPLIES_CTE + """
SELECT domain, description FROM latest WHERE period = :period"""

PUBLISH_BACKFILL_SQL = "WITH " + REPLIES_CTE + """
SELECT period, domain, description FROM latest"""

MERGE_GENERATION_RESULTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM generation_log),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, domain, category, request_hash
                                 ORDER BY CASE WHEN status = 'ok' THEN 0 ELSE 1 END, finished_at DESC, run_id ASC)
              AS rn
    FROM d
)
SELECT run_id, period, domain, category, route, request_hash, response, status, attempts, finished_at, error
FROM r WHERE rn = 1"""

STREAMING_DOMAIN_TOTALS_SQL = """
SELECT domain, date AS period,
       CAST(SUM(transactionrevenue) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(transactions) AS BIGINT) AS transactions,
       CAST(SUM(sessions) AS BIGINT) AS sessions,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM domain_facts WHERE day(date) = 1 GROUP BY domain, date"""

DEDUPE_DELIVERIES_SQL = """
SELECT DISTINCT file_key, period, event_time, event_name, size_bytes, sequencer FROM fact_deliveries"""

PROMPT_FEATURES_SQL = "WITH " + METRICS_CTE + BENCH_CTE + ",\ntyped AS (" + TYPED_PROFILE_SELECT + """
),
display AS (
SELECT domain, category,""" + ",".join(
    f"\n       {_display(c, 0)} AS {c}" if c != "conv_rate" else "\n       conv_rate"
    for c in METRICS
) + ",\n       _merge," + ",".join(
    f"\n       {_display(f'{p}_{m}', 2 if m == 'conv_rate' else 0)} AS {p}_{m}"
    for m in METRICS for _, p in _PROFILE_PREFIX
) + "," + ",".join(f"\n       top_cat_{m}_domain" for m in METRICS) + """,
       binned_aov, binned_conv_rate
FROM typed
)
SELECT :period AS period, CASE WHEN category IS NULL THEN 'standalone' ELSE 'peer' END AS route,
       domain, category, revenue, binned_conv_rate, binned_aov, sessions, cat_median_revenue,
       top_cat_revenue_domain, cat_high_revenue, cat_percentile_90_conv_rate, cat_percentile_10_conv_rate,
       cat_percentile_90_aov, cat_percentile_10_aov, cat_high_sessions, top_cat_sessions_domain,
       cat_median_sessions
FROM display"""


def _category_statistic_sql(stat: str, prefix: str) -> str:
    return "WITH " + METRICS_CTE + BENCH_CTE + """
SELECT category,""" + ",".join(f"\n       {stat}_{m} AS {prefix}_{m}" for m in METRICS) + """
FROM bench"""


CATEGORY_HIGH_SQL = _category_statistic_sql("high", "cat_high")
CATEGORY_LOW_SQL = _category_statistic_sql("low", "cat_low")
CATEGORY_MEDIAN_SQL = _category_statistic_sql("median", "cat_median")
CATEGORY_P10_SQL = _category_statistic_sql("p10", "cat_percentile_10")
CATEGORY_P90_SQL = _category_statistic_sql("p90", "cat_percentile_90")

FILTER_CATEGORISED_SQL = """
SELECT domain, category, country FROM domain_categories WHERE category IS NOT NULL"""

JOIN_INDICATOR_SQL = "WITH " + METRICS_CTE + """
SELECT _merge, CAST(COUNT(*) AS BIGINT) AS rows FROM metrics GROUP BY _merge"""

FILL_MISSING_SQL = "WITH " + RATIOS_CTE + """,
pairs AS (
    SELECT DISTINCT domain, CASE WHEN category IN ('null', '') THEN NULL ELSE category END AS category
    FROM domain_categories
    WHERE category IS NOT NULL
)
SELECT r.domain, p.category,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(r.transactions, 0) AS BIGINT) AS transactions,
       CAST(COALESCE(r.sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(r.conv_rate, 0) AS DECIMAL(10,2)) AS conv_rate,
       CAST(COALESCE(r.aov, 0) AS DECIMAL(20,2)) AS aov,
       CASE WHEN p.domain IS NULL THEN 'right_only' ELSE 'both' END AS _merge
FROM pairs p RIGHT JOIN ratios r ON p.domain = r.domain
WHERE r.revenue IS NULL OR r.transactions IS NULL OR r.sessions IS NULL OR r.conv_rate IS NULL OR r.aov IS NULL"""

LEADER_CHANGES_SQL = "WITH " + HISTORY_CTE + """,
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, category ORDER BY revenue DESC, domain ASC NULLS FIRST) AS rn
    FROM history
),
leaders AS (
    SELECT period, category, MAX(CASE WHEN rn = 1 THEN domain END) AS top_domain,
           CAST(MAX(CASE WHEN rn = 1 THEN revenue END) AS DECIMAL(28,2)) AS top_revenue
    FROM ranked GROUP BY period, category
)
SELECT c.period, c.category, p.top_domain AS old_leader, p.top_revenue AS old_revenue,
       c.top_domain AS new_leader, c.top_revenue AS new_revenue
FROM leaders c
JOIN leaders p ON c.category IS NOT DISTINCT FROM p.category AND c.period = CAST(p.period + INTERVAL 1 MONTH AS DATE)
WHERE c.top_domain IS DISTINCT FROM p.top_domain"""

CATEGORY_SHARE_SHIFT_SQL = "WITH " + HISTORY_CTE + """,
per_cat AS (SELECT period, category, SUM(revenue) AS category_revenue FROM history GROUP BY period, category),
per_month AS (SELECT period, SUM(revenue) AS total FROM history GROUP BY period),
shares AS (
    SELECT c.period, c.category, CAST(c.category_revenue AS DECIMAL(28,2)) AS category_revenue,
           CASE WHEN m.total <> 0 THEN CAST(c.category_revenue AS DOUBLE) / CAST(m.total AS DOUBLE) END AS share
    FROM per_cat c JOIN per_month m ON c.period = m.period
)
SELECT s.period, s.category, s.category_revenue, s.share, p.share AS prev_share,
       (s.share - p.share) * 100 AS change_points
FROM shares s
LEFT JOIN shares p ON s.category IS NOT DISTINCT FROM p.category
                  AND s.period = CAST(p.period + INTERVAL 1 MONTH AS DATE)"""

LEADER_TENURE_SQL = "WITH " + HISTORY_CTE + """,
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, category ORDER BY revenue DESC, domain ASC NULLS FIRST) AS rn
    FROM history
),
leaders AS (
    SELECT period, category, MAX(CASE WHEN rn = 1 THEN domain END) AS leader
    FROM ranked GROUP BY period, category
),
keyed AS (
    SELECT *, year(period) * 12 + month(period)
              - ROW_NUMBER() OVER (PARTITION BY category, leader ORDER BY period) AS run
    FROM leaders
)
SELECT category, leader, MIN(period) AS first_period, MAX(period) AS last_period,
       CAST(COUNT(*) AS BIGINT) AS months
FROM keyed GROUP BY category, leader, run"""

CATEGORY_CHURN_SQL = "WITH " + HISTORY_CTE + """,
cur AS (SELECT DISTINCT period, domain, category FROM history),
months AS (SELECT DISTINCT period FROM cur),
ev AS (
    SELECT COALESCE(c.period, CAST(p.period + INTERVAL 1 MONTH AS DATE)) AS period,
           CASE WHEN c.period IS NOT NULL THEN c.category ELSE p.category END AS category,
           c.period IS NOT NULL AS now, p.period IS NOT NULL AS before
    FROM cur c
    FULL OUTER JOIN cur p
      ON c.period = CAST(p.period + INTERVAL 1 MONTH AS DATE)
     AND c.domain IS NOT DISTINCT FROM p.domain AND c.category IS NOT DISTINCT FROM p.category
)
SELECT period, category,
       CAST(COUNT(*) FILTER (WHERE now AND NOT before) AS BIGINT) AS joined,
       CAST(COUNT(*) FILTER (WHERE before AND NOT now) AS BIGINT) AS "left",
       CAST(COUNT(*) FILTER (WHERE now AND before) AS BIGINT) AS stayed
FROM ev WHERE period IN (SELECT period FROM months)
GROUP BY period, category"""

MARKET_REPORT_SQL = """
WITH totals AS (
    SELECT domain, date AS period, SUM(transactionrevenue) AS revenue, SUM(transactions) AS transactions, SUM(sessions) AS sessions
    FROM domain_facts WHERE day(date) = 1 GROUP BY ALL
),
listed AS (
    SELECT DISTINCT domain, country, category FROM domain_categories c
    WHERE category IS NOT NULL OR NOT EXISTS (SELECT 1 FROM domain_categories d WHERE d.domain = c.domain AND d.category IS NOT NULL)
),
spread AS (
    SELECT t.*, l.country, CASE WHEN l.category NOT IN ('null', '') THEN l.category END AS category
    FROM totals t LEFT JOIN listed l ON t.domain = l.domain
),
once AS (
    SELECT DISTINCT s.span, CAST(date_trunc(s.span, r.period) AS DATE) AS period, b.by_country, b.by_category,
           CASE WHEN b.by_country THEN r.country END AS country, CASE WHEN b.by_category THEN r.category END AS category,
           r.domain, r.period AS month, r.revenue, r.transactions, r.sessions
    FROM spread r, (VALUES ('month'), ('quarter'), ('year')) s(span),
         (VALUES (true, true), (true, false), (false, true), (false, false)) b(by_country, by_category)
)
SELECT span, period, by_country, by_category, country, category,
       COUNT(DISTINCT domain) + MAX(CASE WHEN domain IS NULL THEN 1 ELSE 0 END) AS shops,
       CAST(SUM(COALESCE(revenue, 0)) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(COALESCE(transactions, 0)) AS BIGINT) AS transactions, CAST(SUM(COALESCE(sessions, 0)) AS BIGINT) AS sessions
FROM once GROUP BY ALL"""

REVENUE_SHIFTS_SQL = """
WITH totals AS (
    SELECT domain, date AS period, SUM(transactionrevenue) AS revenue
    FROM domain_facts WHERE day(date) = 1 AND domain IS NOT NULL GROUP BY ALL HAVING SUM(transactionrevenue) IS NOT NULL
),
compared AS (
    SELECT t.domain, t.period,
           (SELECT CASE WHEN COUNT(*) = 6 THEN list_sort(list(b.revenue)) END FROM totals b
            WHERE b.domain = t.domain AND b.period >= t.period - INTERVAL 6 MONTH AND b.period < t.period) AS earlier,
           (SELECT CASE WHEN COUNT(*) = 6 THEN list_sort(list(b.revenue)) END FROM totals b
            WHERE b.domain = t.domain AND b.period >= t.period AND b.period < t.period + INTERVAL 6 MONTH) AS later
    FROM totals t
),
medians AS (
    SELECT domain, period, CAST((earlier[3] + earlier[4]) * 0.5 AS DECIMAL(30,3)) AS before, CAST((later[3] + later[4]) * 0.5 AS DECIMAL(30,3)) AS after
    FROM compared WHERE earlier IS NOT NULL AND later IS NOT NULL
),
shifted AS (
    SELECT *, after > before AS rising, CAST(greatest(before, after) AS DOUBLE) / CAST(least(before, after) AS DOUBLE) AS ratio
    FROM medians WHERE least(before, after) > 0 AND greatest(before, after) >= 2 * least(before, after)
),
runs AS (
    SELECT *, period - to_months(CAST(ROW_NUMBER() OVER (PARTITION BY domain, rising ORDER BY period) AS INTEGER)) AS run FROM shifted
)
SELECT domain, period, before, after
FROM runs QUALIFY ROW_NUMBER() OVER (PARTITION BY domain, rising, run ORDER BY ratio DESC, period) = 1"""

# A month's data are due on day 15 of the next month.
OVERDUE_DELIVERIES_SQL = """
WITH arrivals AS (
    SELECT date_trunc('month', period) AS month, MIN(event_time) AS first FROM fact_deliveries WHERE period IS NOT NULL GROUP BY 1
),
months AS (
    SELECT unnest(generate_series((SELECT MIN(month) FROM arrivals)::TIMESTAMP,
                                  (SELECT MAX(event_time) FROM fact_deliveries)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
),
due AS (SELECT month, month + INTERVAL 1 MONTH + INTERVAL 14 DAY AS due_at FROM months)
SELECT CAST(d.month AS DATE) AS period, d.due_at, a.first AS arrived_at
FROM due d LEFT JOIN arrivals a ON a.month = d.month
WHERE d.due_at <= (SELECT MAX(event_time) FROM fact_deliveries) AND (a.first IS NULL OR a.first >= d.due_at)"""
