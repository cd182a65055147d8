"""Plain SQL (DuckDB dialect) stating what the run-history queries return.

Each constant is a self-contained query over views named like the landed
tables (``scenario_runs``, ``run_results``, ``projects``, ``datasets``,
``ledger_rows``).  They exist to check the Spark jobs on small tables.
"""

RUN_HISTORY_SQL = """SELECT r.run_id, r.user_id, r.project_id, r.dataset_id,
       json_extract_string(r.config_json, '$.mapping.id') AS id_col,
       json_extract_string(r.config_json, '$.mapping.date') AS date_col,
       json_extract_string(r.config_json, '$.mapping.volume') AS volume_col,
       json_extract_string(r.config_json, '$.mapping.revenue') AS revenue_col,
       json_extract_string(r.config_json, '$.methods.A') AS method_a,
       json_extract_string(r.config_json, '$.methods.B') AS method_b,
       json_extract_string(r.config_json, '$.methods.C') AS method_c,
       CAST(json_extract(r.config_json, '$.ss_params.z_score') AS DOUBLE) AS z_score,
       CAST(json_extract(r.config_json, '$.ss_params.lead_time') AS DOUBLE) AS lead_time,
       CAST(json_extract(r.config_json, '$.abc_threshold') AS DOUBLE) AS abc_threshold,
       json_extract_string(r.config_json, '$.cleaning.fill_voids') AS cleaning,
       r.updated_at,
       (SELECT count(*) FROM run_results x WHERE x.run_id = r.run_id) AS results
FROM scenario_runs r"""

LOAD_SAVED_REPORTS_SQL = """WITH e AS (
  SELECT results_id, run_id,
         unnest(json_extract(result_json, '$.forecast_report[*]')) AS el,
         generate_subscripts(json_extract(result_json, '$.forecast_report[*]'), 1) AS position
  FROM run_results)
SELECT results_id, run_id, CAST(position AS INTEGER) AS position,
       json_extract_string(el, '$.item_id') AS item_id,
       json_extract_string(el, '$.category') AS category,
       CAST(json_extract(el, '$.forecast') AS DOUBLE) AS forecast,
       CAST(json_extract(el, '$.safety_stock') AS DOUBLE) AS safety_stock,
       CAST(json_extract(el, '$.total_need') AS DOUBLE) AS total_need
FROM e"""

LOAD_SAVED_ANALYSIS_SQL = """WITH e AS (
  SELECT results_id, run_id,
         unnest(json_extract(result_json, '$.analysis_table[*]')) AS el,
         generate_subscripts(json_extract(result_json, '$.analysis_table[*]'), 1) AS position
  FROM run_results),
k AS (SELECT run_id, json_extract_string(config_json, '$.mapping.id') AS id_key,
             json_extract_string(config_json, '$.mapping.revenue') AS rev_key FROM scenario_runs)
SELECT e.results_id, e.run_id, CAST(e.position AS INTEGER) AS position,
       json_extract_string(e.el, '$."' || k.id_key || '"') AS item_id,
       CAST(json_extract(e.el, '$."' || k.rev_key || '"') AS DOUBLE) AS revenue,
       json_extract_string(e.el, '$.abc_category') AS abc_category,
       json_extract_string(e.el, '$.xyz_category') AS xyz_category,
       CAST(json_extract(e.el, '$.xyz_cv') AS DOUBLE) AS xyz_cv,
       json_extract_string(e.el, '$.final_category') AS final_category
FROM e JOIN k ON e.run_id = k.run_id"""

# Both lists side by side; where one is shorter its columns are null.
MIGRATE_SAVED_RESULTS_SQL = f"""SELECT results_id, coalesce(r.run_id, a.run_id) AS run_id, position,
       coalesce(r.item_id, a.item_id) AS item_id, revenue, abc_category, xyz_category, xyz_cv,
       category, forecast, safety_stock, total_need
FROM ({LOAD_SAVED_REPORTS_SQL}) r FULL JOIN ({LOAD_SAVED_ANALYSIS_SQL}) a USING (results_id, position)
WHERE coalesce(r.run_id, a.run_id) IN (SELECT run_id FROM scenario_runs)"""

SAVED_SUMMARY_COUNTS_SQL = """WITH s AS (
  SELECT results_id, run_id, json_extract(result_json, '$.summary') AS sm FROM run_results),
d AS (
  SELECT results_id, run_id, 'abc' AS dimension, json_extract(sm, '$.abc_counts') AS m FROM s
  UNION ALL SELECT results_id, run_id, 'xyz', json_extract(sm, '$.xyz_counts') FROM s
  UNION ALL SELECT results_id, run_id, 'final', json_extract(sm, '$.final_categories') FROM s),
k AS (SELECT results_id, run_id, dimension, m, unnest(json_keys(m)) AS category FROM d WHERE m IS NOT NULL)
SELECT results_id, run_id, dimension, category,
       CAST(json_extract(m, '$."' || category || '"') AS BIGINT) AS items FROM k
UNION ALL
SELECT results_id, run_id, 'total', 'all', CAST(json_extract(sm, '$.total_items') AS BIGINT)
FROM s WHERE json_extract(sm, '$.total_items') IS NOT NULL"""

LATEST_RESULT_PER_RUN_SQL = """SELECT run_id, arg_max(results_id, (created_at, results_id)) AS results_id,
       max(created_at) AS created_at, count(*) AS saved_count
FROM run_results GROUP BY run_id"""

INCOMPLETE_SAVES_SQL = """SELECT run_id, user_id, project_id, dataset_id, updated_at FROM scenario_runs r
WHERE NOT EXISTS (SELECT 1 FROM run_results x WHERE x.run_id = r.run_id)"""

PROJECT_HISTORY_SUMMARY_SQL = """SELECT p.project_id, p.user_id, p.title,
       (SELECT count(*) FROM scenario_runs r WHERE r.project_id = p.project_id) AS runs,
       (SELECT count(*) FROM run_results x JOIN scenario_runs r ON x.run_id = r.run_id
         WHERE r.project_id = p.project_id) AS results,
       (SELECT count(DISTINCT dataset_id) FROM scenario_runs r WHERE r.project_id = p.project_id) AS datasets,
       (SELECT max(updated_at) FROM scenario_runs r WHERE r.project_id = p.project_id) AS last_update
FROM projects p"""

SAVED_RESULT_DIFF_SQL = """WITH ends AS (
  SELECT run_id, arg_min(results_id, (created_at, results_id)) AS first_id,
         arg_max(results_id, (created_at, results_id)) AS last_id
  FROM run_results GROUP BY run_id HAVING count(*) >= 2),
rep AS (
  SELECT results_id, run_id,
         json_extract_string(unnest(json_extract(result_json, '$.forecast_report[*]')), '$.item_id') AS item_id,
         json_extract_string(unnest(json_extract(result_json, '$.forecast_report[*]')), '$.category') AS category
  FROM run_results),
o AS (SELECT rep.run_id, item_id, category FROM rep JOIN ends ON rep.results_id = ends.first_id AND rep.run_id = ends.run_id),
n AS (SELECT rep.run_id, item_id, category FROM rep JOIN ends ON rep.results_id = ends.last_id AND rep.run_id = ends.run_id)
SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.item_id, n.item_id) AS item_id,
       o.category AS old_category, n.category AS new_category
FROM o FULL OUTER JOIN n ON o.run_id = n.run_id AND o.item_id = n.item_id
WHERE o.category IS DISTINCT FROM n.category"""

OWNER_DATASETS_SQL = """SELECT d.dataset_id, d.user_id, d.file_name, d.file_path,
       (SELECT count(*) FROM ledger_rows l WHERE l.dataset_id = d.dataset_id) AS lines,
       (SELECT count(DISTINCT sku) FROM ledger_rows l WHERE l.dataset_id = d.dataset_id) AS items
FROM datasets d"""

DATASET_DELETE_CHECK_SQL = """SELECT d.dataset_id,
       (SELECT count(*) FROM scenario_runs r WHERE r.dataset_id = d.dataset_id) AS using_runs,
       (SELECT count(*) FROM scenario_runs r WHERE r.dataset_id = d.dataset_id) = 0 AS deletable
FROM datasets d"""

LOAD_USER_DATASET_SQL = """SELECT l.* FROM ledger_rows l
WHERE l.dataset_id IN (SELECT dataset_id FROM datasets WHERE user_id = 7)"""

REPLACE_RUN_SQL = """SELECT run_id, user_id, project_id, dataset_id, scenario_id,
       CASE WHEN run_id = (SELECT min(run_id) FROM scenario_runs)
            THEN '{"mapping": {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"}, "ss_params": {"z_score": 1.65, "lead_time": 1.0}}'
            ELSE config_json END AS config_json,
       CASE WHEN run_id = (SELECT min(run_id) FROM scenario_runs)
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM scenario_runs"""

PRUNE_PROJECT_HISTORY_SQL = """WITH p AS (
  SELECT project_id FROM scenario_runs GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1)
SELECT results_id, run_id, result_json, metrics_json, created_at FROM run_results
WHERE run_id NOT IN (SELECT run_id FROM scenario_runs WHERE project_id IN (SELECT project_id FROM p))"""

PRUNE_OWNER_HISTORY_SQL = """WITH doomed AS (
  SELECT run_id FROM scenario_runs
  WHERE user_id = 7 OR project_id IN (SELECT project_id FROM projects WHERE user_id = 7)),
refused AS (
  SELECT count(*) > 0 AS r FROM scenario_runs
  WHERE run_id NOT IN (SELECT run_id FROM doomed)
    AND dataset_id IN (SELECT dataset_id FROM datasets WHERE user_id = 7))
SELECT run_id, user_id, project_id, dataset_id, scenario_id, config_json, updated_at FROM scenario_runs
WHERE (SELECT r FROM refused) OR run_id NOT IN (SELECT run_id FROM doomed)"""

ITEM_CLASS_HISTORY_SQL = """WITH e AS (
  SELECT x.results_id, x.run_id, x.created_at,
         unnest(json_extract(x.result_json, '$.analysis_table[*]')) AS el
  FROM run_results x),
k AS (SELECT run_id, dataset_id, json_extract_string(config_json, '$.mapping.id') AS id_key FROM scenario_runs),
rows AS (
  SELECT k.dataset_id, json_extract_string(e.el, '$."' || k.id_key || '"') AS item_id,
         json_extract_string(e.el, '$.final_category') AS final_category, e.created_at, e.results_id
  FROM e JOIN k ON e.run_id = k.run_id),
ordered AS (
  SELECT *, lag(final_category) OVER (PARTITION BY dataset_id, item_id ORDER BY created_at, results_id) AS prev
  FROM rows WHERE item_id IS NOT NULL)
SELECT dataset_id, item_id, count(*) AS results,
       arg_min(final_category, (created_at, results_id)) AS first_category,
       arg_max(final_category, (created_at, results_id)) AS latest_category,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM final_category THEN 1 ELSE 0 END) AS BIGINT)
         AS changes
FROM ordered GROUP BY dataset_id, item_id"""
