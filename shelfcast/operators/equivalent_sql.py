"""Plain SQL (DuckDB dialect) stating what the ledger analyses return.

Each constant is a self-contained query over a view ``ledger_rows`` with the
landed table's columns.  They are written for clarity, not speed -- a
single-node engine runs them over small tables to check the Spark jobs,
which compute the same results with partitioned plans.  Defaults: ``zeros``
cleaning, threshold 80 (limits 0.8 and 0.9500000000000001), z 1.65, lead
time 1.  Rounding is half to even at two places.  Means and deviations
come from exact integer sums of the series in millionths, with one
division and a square root in floating point, exactly as the Spark jobs
compute them.
"""

# Cleaned lines in zeros mode.
_TX = """tx AS (
  SELECT line_id, coalesce(sku, '0') AS item_id, sold_at AS ts,
         coalesce(qty, 0.0) AS volume, coalesce(amount, 0.0) AS revenue
  FROM ledger_rows)"""

# Exact revenue per item and the running share, best seller first.
_SHARES = """items AS (
  SELECT item_id, sum(CAST(revenue AS DECIMAL(28,6))) AS rev FROM {src} GROUP BY item_id),
total AS (SELECT sum(rev) AS t FROM items),
shares AS (
  SELECT item_id, CAST(rev AS DOUBLE) AS revenue, rev,
         row_number() OVER w AS position,
         CAST(sum(rev) OVER w AS DOUBLE) AS cum_revenue,
         CASE WHEN (SELECT t FROM total) = 0 THEN NULL
              ELSE CAST(sum(rev) OVER w AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) END AS cum_share
  FROM items
  WINDOW w AS (ORDER BY rev DESC, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
abc AS (
  SELECT *, CASE WHEN cum_share <= CAST(0.8 AS DOUBLE) THEN 'A'
                 WHEN cum_share <= CAST(0.9500000000000001 AS DOUBLE) THEN 'B'
                 ELSE 'C' END AS abc_category
  FROM shares)"""

# Monthly demand, the gap-filled calendar of each item and its statistics.
_DEMAND = """monthly AS (
  SELECT item_id, last_day(ts) AS month, sum(CAST(volume AS DECIMAL(28,6))) AS vol_dec,
         CAST(sum(CAST(volume AS DECIMAL(28,6))) AS DOUBLE) AS volume
  FROM {src} WHERE ts IS NOT NULL GROUP BY item_id, last_day(ts)),
spans AS (SELECT item_id, min(month) AS first_month, max(month) AS last_month FROM monthly GROUP BY item_id),
calendar AS (
  SELECT item_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month
  FROM (SELECT item_id, unnest(generate_series(CAST(date_trunc('month', first_month) AS TIMESTAMP),
                                               CAST(date_trunc('month', last_month) AS TIMESTAMP),
                                               INTERVAL 1 MONTH)) AS m FROM spans)),
filled AS (
  SELECT c.item_id, c.month, coalesce(m.volume, 0.0) AS volume,
         CAST(coalesce(m.vol_dec, 0) * 1000000 AS HUGEINT) AS xm
  FROM calendar c LEFT JOIN monthly m ON m.item_id = c.item_id AND m.month = c.month),
stats AS (
  SELECT item_id, CAST(count(*) AS INTEGER) AS months,
         CAST(sum(xm) AS DOUBLE) / CAST(count(*) AS DOUBLE) / CAST(1e6 AS DOUBLE) AS mean,
         CASE WHEN count(*) > 1 THEN sqrt(greatest(
           CAST(CAST(count(*) AS HUGEINT) * sum(xm * xm) - sum(xm) * sum(xm) AS DOUBLE)
           / (CAST(count(*) AS DOUBLE) * CAST(count(*) - 1 AS DOUBLE)) / CAST(1e12 AS DOUBLE), 0.0)) END AS std,
         list(volume ORDER BY month) AS series
  FROM filled GROUP BY item_id),
xyz AS (
  SELECT item_id, months, mean, std, series,
         CASE WHEN std IS NULL OR mean = 0 THEN 1.0 ELSE std / mean END AS xyz_cv
  FROM stats),
xyz_class AS (
  SELECT *, CASE WHEN xyz_cv <= CAST(0.10 AS DOUBLE) THEN 'X'
                 WHEN xyz_cv <= CAST(0.25 AS DOUBLE) THEN 'Y' ELSE 'Z' END AS xyz_category
  FROM xyz)"""

_ANALYSIS = """analysis AS (
  SELECT a.item_id, a.abc_category, a.revenue, a.rev, x.xyz_category, x.xyz_cv,
         a.abc_category || x.xyz_category AS final_category, x.months, x.mean, x.std, x.series
  FROM abc a JOIN xyz_class x ON a.item_id = x.item_id)"""


def _with(*parts: str, src: str = "tx") -> str:
    return "WITH " + ",\n".join(p.replace("{src}", src) for p in parts) + "\n"


FILL_ZEROS_SQL = _with(_TX) + "SELECT line_id, item_id, ts, volume, revenue FROM tx"

SKIP_MISSING_SQL = """SELECT line_id, sku AS item_id, sold_at AS ts, qty AS volume, amount AS revenue
FROM ledger_rows WHERE sku IS NOT NULL"""

SORT_BY_DATE_SQL = _with(_TX) + """SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, line_id, volume, revenue,
                          item_id) AS position, line_id, item_id, ts, volume, revenue
FROM tx"""

DATA_QUALITY_PROFILE_SQL = """WITH c AS (
  SELECT count(*) AS all_rows,
         count(*) FILTER (WHERE sku IS NULL) AS null_sku,
         count(*) FILTER (WHERE sold_at IS NULL) AS null_sold_at,
         count(*) FILTER (WHERE qty IS NULL) AS null_qty,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE qty < 0) AS negative_qty,
         count(*) FILTER (WHERE amount = 0) AS zero_amount,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_rows)) AS repeated_rows,
         count(*) FILTER (WHERE sku <> trim(sku)) AS padded_sku,
         count(*) FILTER (WHERE regexp_matches(sku, '[a-z]')) AS lower_case_sku,
         count(*) FILTER (WHERE loaded_at > sold_at + INTERVAL 30 DAY) AS late_rows
  FROM ledger_rows)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNPIVOT (row_count FOR check_name IN (all_rows, null_sku, null_sold_at, null_qty, null_amount,
         negative_qty, zero_amount, repeated_rows, padded_sku, lower_case_sku, late_rows))"""

ITEM_REVENUE_SQL = _with(_TX, _SHARES) + "SELECT item_id, revenue FROM shares"

TOTAL_REVENUE_SQL = _with(_TX, _SHARES) + """SELECT CAST(coalesce(sum(rev), 0) AS DOUBLE) AS total_revenue,
       count(*) AS items FROM items"""

CUMULATIVE_SHARE_SQL = _with(_TX, _SHARES) + """SELECT item_id, revenue, position, cum_revenue, cum_share
FROM shares"""

ABC_ANALYSIS_SQL = _with(_TX, _SHARES) + "SELECT item_id, revenue, cum_share, abc_category FROM abc"

ABC_THRESHOLD_SWEEP_SQL = _with(_TX, _SHARES) + """, t AS (SELECT CAST(x AS INTEGER) AS threshold FROM range(0, 101, 5) r(x))
SELECT t.threshold,
       count(s.item_id) FILTER (WHERE s.cum_share <= t.threshold / 100.0) AS a_items,
       count(s.item_id) FILTER (WHERE s.cum_share > t.threshold / 100.0
                                AND s.cum_share <= t.threshold / 100.0 + 0.15) AS b_items,
       count(s.item_id) FILTER (WHERE s.cum_share IS NULL
                                OR s.cum_share > t.threshold / 100.0 + 0.15) AS c_items
FROM t LEFT JOIN shares s ON TRUE GROUP BY t.threshold"""

MONTHLY_DEMAND_SQL = _with(_TX, _DEMAND) + "SELECT item_id, month, volume FROM monthly"

FILL_MONTH_GAPS_SQL = _with(_TX, _DEMAND) + "SELECT item_id, month, volume FROM filled"

DEMAND_STATS_SQL = _with(_TX, _DEMAND) + "SELECT item_id, months, mean, std FROM stats"

DEMAND_CV_SQL = _with(_TX, _DEMAND) + "SELECT item_id, xyz_cv FROM xyz"

XYZ_ANALYSIS_SQL = _with(_TX, _DEMAND) + "SELECT item_id, xyz_cv, xyz_category FROM xyz_class"

ANALYSIS_TABLE_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT item_id, abc_category, revenue,
       xyz_category, xyz_cv, final_category FROM analysis"""

_Q1_2023 = """wtx AS (SELECT * FROM tx WHERE ts >= TIMESTAMP '2023-01-01 00:00:00'
                                AND ts < TIMESTAMP '2023-04-01 00:00:00')"""

PERIOD_ANALYSIS_TABLE_SQL = _with(_TX, _Q1_2023, _SHARES, _DEMAND, _ANALYSIS, src="wtx") + """SELECT item_id,
       abc_category, revenue, xyz_category, xyz_cv, final_category FROM analysis"""


def _year_analysis(year: int) -> str:
    body = _with(
        _TX,
        f"""wtx AS (SELECT * FROM tx WHERE ts >= TIMESTAMP '{year}-01-01 00:00:00'
                                AND ts < TIMESTAMP '{year + 1}-01-01 00:00:00')""",
        _SHARES, _DEMAND, _ANALYSIS, src="wtx")
    return body + "SELECT item_id, final_category FROM analysis"


CLASS_MIGRATION_SQL = f"""WITH y1 AS ({_year_analysis(2023)}),
y2 AS ({_year_analysis(2024)})
SELECT y1.final_category AS from_category, y2.final_category AS to_category, count(*) AS items
FROM y1 JOIN y2 ON y1.item_id = y2.item_id GROUP BY 1, 2"""

ASSIGN_METHOD_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT item_id, abc_category, months,
       CASE abc_category WHEN 'A' THEN 'holt' WHEN 'B' THEN 'sma' WHEN 'C' THEN 'naive' ELSE 'naive' END AS method,
       CASE WHEN months < 3 THEN 'naive'
            ELSE CASE abc_category WHEN 'A' THEN 'holt' WHEN 'B' THEN 'sma' ELSE 'naive' END END AS effective_method
FROM analysis"""

FORECAST_NAIVE_SQL = _with(_TX, _DEMAND) + "SELECT item_id, series[-1] AS forecast FROM stats"

FORECAST_SMA_SQL = _with(_TX, _DEMAND) + """SELECT item_id, (series[-3] + series[-2] + series[-1]) / 3.0 AS forecast
FROM stats WHERE months >= 3"""

# Method map A sma, B ets (unknown), C absent.
_DISPATCH = """dispatch AS (
  SELECT item_id, abc_category, std,
         CASE WHEN abc_category = 'A' AND months >= 3 THEN 'sma' ELSE 'naive' END AS method_used,
         CASE WHEN abc_category = 'A' AND months >= 3 THEN (series[-3] + series[-2] + series[-1]) / 3.0
              ELSE series[-1] END AS forecast
  FROM analysis)"""

FORECAST_DISPATCH_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS, _DISPATCH) + """SELECT item_id, abc_category,
       method_used, forecast FROM dispatch"""

_SS = "CASE WHEN std IS NULL OR std = 0 THEN 0.0 ELSE round_even(1.65 * std * sqrt(1.0) * 100, 0) / 100 END"

SAFETY_STOCK_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + f"SELECT item_id, {_SS} AS safety_stock FROM analysis"

TOTAL_NEED_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS, _DISPATCH) + f""", ss AS (
  SELECT item_id, forecast, {_SS} AS safety_stock FROM dispatch)
SELECT item_id, round_even(forecast * 100, 0) / 100 AS forecast, safety_stock,
       round_even((forecast + safety_stock) * 100, 0) / 100 AS total_need
FROM ss"""

SERVICE_LEVEL_SWEEP_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """, settings AS (
  SELECT * FROM (VALUES (0.80, 0.84), (0.85, 1.04), (0.90, 1.28), (0.95, 1.65), (0.99, 2.33)) s(service_level, z_score),
                (VALUES (0.5), (1.0), (2.0), (3.0)) l(lead_time)),
stock AS (
  SELECT CAST(s.service_level AS DOUBLE) AS service_level, CAST(s.lead_time AS DOUBLE) AS lead_time,
         CAST(s.z_score AS DOUBLE) AS z_score,
         CASE WHEN a.std IS NULL OR a.std = 0 THEN 0.0
              ELSE round_even(CAST(s.z_score AS DOUBLE) * a.std * sqrt(CAST(s.lead_time AS DOUBLE)) * 100, 0) / 100
         END AS ss
  FROM analysis a, settings s)
SELECT service_level, lead_time, z_score,
       CAST(sum(CAST(ss AS DECIMAL(28,2))) AS DOUBLE) AS total_safety_stock,
       count(*) FILTER (WHERE ss > 0) AS items_with_stock
FROM stock GROUP BY 1, 2, 3"""

TOTAL_ITEMS_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + "SELECT count(*) AS total_items FROM analysis"

CLASS_COUNTS_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT 'abc' AS dimension, abc_category AS category,
       count(*) AS items FROM abc GROUP BY 2
UNION ALL SELECT 'xyz', xyz_category, count(*) FROM xyz_class GROUP BY 2
UNION ALL SELECT 'final', final_category, count(*) FROM analysis GROUP BY 2"""

MATRIX_COUNTS_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT abc_category, xyz_category,
       count(*) AS items FROM analysis GROUP BY 1, 2"""

MATRIX_PIVOT_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT c.abc_category,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'X') AS X,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'Y') AS Y,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'Z') AS Z
FROM (VALUES ('A'), ('B'), ('C')) c(abc_category)
LEFT JOIN analysis a ON a.abc_category = c.abc_category GROUP BY c.abc_category"""

ABC_DISTRIBUTION_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT abc_category, count(*) AS items,
       count(*) / (SELECT count(*) FROM analysis) AS share
FROM analysis GROUP BY abc_category"""

SORT_BY_REVENUE_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """SELECT row_number() OVER (ORDER BY rev DESC, item_id)
       AS position, item_id, revenue, final_category FROM analysis"""

TOP_RECOMMENDATION_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + f"""SELECT item_id, {_SS} AS safety_stock
FROM analysis ORDER BY rev DESC, item_id LIMIT 1"""

_PER_DATASET = """dtx AS (
  SELECT dataset_id, coalesce(sku, '0') AS item_id, sold_at AS ts,
         coalesce(qty, 0.0) AS volume, coalesce(amount, 0.0) AS revenue FROM ledger_rows),
items AS (SELECT dataset_id, item_id, sum(CAST(revenue AS DECIMAL(28,6))) AS rev FROM dtx GROUP BY 1, 2),
shares AS (
  SELECT dataset_id, item_id, CAST(rev AS DOUBLE) AS revenue,
         CASE WHEN sum(rev) OVER (PARTITION BY dataset_id) = 0 THEN NULL
              ELSE CAST(sum(rev) OVER w AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY dataset_id) AS DOUBLE)
         END AS cum_share
  FROM items
  WINDOW w AS (PARTITION BY dataset_id ORDER BY rev DESC, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
abc AS (
  SELECT *, CASE WHEN cum_share <= CAST(0.8 AS DOUBLE) THEN 'A'
                 WHEN cum_share <= CAST(0.9500000000000001 AS DOUBLE) THEN 'B' ELSE 'C' END AS abc_category
  FROM shares),
monthly AS (
  SELECT dataset_id, item_id, last_day(ts) AS month, sum(CAST(volume AS DECIMAL(28,6))) AS vol_dec
  FROM dtx WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
spans AS (SELECT dataset_id, item_id, min(month) AS f, max(month) AS l FROM monthly GROUP BY 1, 2),
calendar AS (
  SELECT dataset_id, item_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month
  FROM (SELECT dataset_id, item_id, unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
        CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM spans)),
filled AS (
  SELECT c.dataset_id, c.item_id, c.month, CAST(coalesce(m.vol_dec, 0) * 1000000 AS HUGEINT) AS xm FROM calendar c
  LEFT JOIN monthly m ON m.dataset_id = c.dataset_id AND m.item_id = c.item_id AND m.month = c.month),
stats AS (
  SELECT dataset_id, item_id,
         CAST(sum(xm) AS DOUBLE) / CAST(count(*) AS DOUBLE) / CAST(1e6 AS DOUBLE) AS mean,
         CASE WHEN count(*) > 1 THEN sqrt(greatest(
           CAST(CAST(count(*) AS HUGEINT) * sum(xm * xm) - sum(xm) * sum(xm) AS DOUBLE)
           / (CAST(count(*) AS DOUBLE) * CAST(count(*) - 1 AS DOUBLE)) / CAST(1e12 AS DOUBLE), 0.0)) END AS std
  FROM filled GROUP BY 1, 2),
xyz AS (
  SELECT dataset_id, item_id, CASE WHEN std IS NULL OR mean = 0 THEN 1.0 ELSE std / mean END AS xyz_cv FROM stats),
analysis AS (
  SELECT a.dataset_id, a.item_id, a.abc_category, a.revenue,
         CASE WHEN x.xyz_cv <= CAST(0.10 AS DOUBLE) THEN 'X' WHEN x.xyz_cv <= CAST(0.25 AS DOUBLE) THEN 'Y' ELSE 'Z' END
           AS xyz_category, x.xyz_cv
  FROM abc a JOIN xyz x ON a.dataset_id = x.dataset_id AND a.item_id = x.item_id)"""

SCENARIO_PER_DATASET_SQL = "WITH " + _PER_DATASET + """
SELECT dataset_id, item_id, abc_category, revenue, xyz_category, xyz_cv,
       abc_category || xyz_category AS final_category FROM analysis"""

DATASET_MATRIX_COUNTS_SQL = "WITH " + _PER_DATASET + """,
ds AS (SELECT DISTINCT dataset_id FROM analysis),
grid AS (SELECT dataset_id, c FROM ds, (VALUES ('A'), ('B'), ('C')) t(c))
SELECT g.dataset_id, g.c AS abc_category,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'X') AS X,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'Y') AS Y,
       count(a.item_id) FILTER (WHERE a.xyz_category = 'Z') AS Z
FROM grid g LEFT JOIN analysis a ON a.dataset_id = g.dataset_id AND a.abc_category = g.c
GROUP BY g.dataset_id, g.c"""

METHOD_BACKTEST_SQL = _with(_TX, _SHARES, _DEMAND, _ANALYSIS) + """, h AS (
  SELECT item_id, abc_category, series[-1] AS actual, series[-2] AS naive_forecast,
         (series[-4] + series[-3] + series[-2]) / 3.0 AS sma_forecast
  FROM analysis WHERE months >= 4)
SELECT item_id, abc_category, actual, naive_forecast, sma_forecast,
       abs(naive_forecast - actual) AS naive_error, abs(sma_forecast - actual) AS sma_error FROM h"""

RECONCILE_STOCK_COUNTS_SQL = """WITH counts AS (
  SELECT dataset_id, item_id, as_of, max(on_hand) AS on_hand FROM stock_on_hand
  WHERE on_hand IS NOT NULL GROUP BY ALL),
spans AS (
  SELECT *, lag(as_of) OVER w AS previous_as_of, lag(on_hand) OVER w AS previous_on_hand
  FROM counts WINDOW w AS (PARTITION BY dataset_id, item_id ORDER BY as_of)),
sold AS (
  SELECT s.*, (SELECT coalesce(sum(CAST(l.qty AS DECIMAL(28,6))), 0) FROM ledger_rows l
               WHERE l.dataset_id = s.dataset_id AND coalesce(l.sku, '0') = s.item_id
                 AND l.sold_at > s.previous_as_of AND l.sold_at <= s.as_of) AS sold
  FROM spans s WHERE previous_as_of IS NOT NULL)
SELECT dataset_id, item_id, previous_as_of, as_of, previous_on_hand, on_hand, CAST(sold AS DOUBLE) AS sold,
       on_hand - previous_on_hand + CAST(sold AS DOUBLE) AS received FROM sold"""
