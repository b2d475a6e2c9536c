-- Structural rules of the weekly entity panel, one row per rule.
WITH d AS (SELECT DISTINCT entity_id, t FROM entity_panel),
e AS (SELECT entity_id, count(*) AS n_t, min(t) AS t_min, max(t) AS t_max FROM d GROUP BY entity_id),
w0 AS (SELECT entity_id, any_value(week_start) AS w0 FROM entity_panel WHERE t = 0 GROUP BY entity_id),
s AS (
  SELECT (SELECT count(*) FROM entity_panel) - (SELECT count(*) FROM d) AS repeated_rows,
         (SELECT count(*) FROM e WHERE t_min <> 0 OR t_max <> n_t - 1) AS gaps,
         (SELECT count(*) FROM entity_panel p LEFT JOIN w0 USING (entity_id)
           WHERE w0.w0 IS NULL OR p.week_start <> w0.w0 + 7 * p.t) AS week_step,
         (SELECT count(*) FROM entity_panel WHERE a_s NOT IN (0, 1) OR a_d NOT IN (0, 1) OR o NOT IN (0, 1)
           OR delta NOT IN (-1, 0)) AS bad_flags,
         (SELECT count(*) FROM entity_panel WHERE a_d = 0 AND (delta <> 0 OR o <> 0)) AS absent_do,
         (SELECT count(*) FROM entity_panel WHERE (s IS NULL AND a_s = 1) OR (s IS NOT NULL AND a_s = 0)) AS say_null_mismatch
)
SELECT 'repeated_rows' AS rule, repeated_rows::DOUBLE AS observed, repeated_rows = 0 AS passed FROM s
UNION ALL SELECT 'gaps', gaps, gaps = 0 FROM s
UNION ALL SELECT 'week_step', week_step, week_step = 0 FROM s
UNION ALL SELECT 'bad_flags', bad_flags, bad_flags = 0 FROM s
UNION ALL SELECT 'absent_do', absent_do, absent_do = 0 FROM s
UNION ALL SELECT 'say_null_mismatch', say_null_mismatch, say_null_mismatch = 0 FROM s
