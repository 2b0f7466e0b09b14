WITH ranked AS (
  SELECT run_id, order_id, outcome,
         row_number() OVER (PARTITION BY run_id, order_id
                            ORDER BY settled_at DESC NULLS LAST, attempt_id DESC NULLS LAST) AS place
  FROM load_attempts WHERE order_id IS NOT NULL
), timed AS (
  SELECT run_id, job_type,
         CASE WHEN finished_at >= started_at THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS seconds
  FROM load_runs
)
SELECT t.run_id, any_value(job_type) AS job_type, count(order_id) AS orders,
       count(*) FILTER (outcome = 'loaded') AS loaded, count(*) FILTER (outcome = 'stale') AS stale,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'rejected') AS rejected, any_value(seconds) AS seconds,
       count(*) FILTER (outcome = 'loaded') / nullif(any_value(seconds), 0) AS loaded_per_second
FROM timed t LEFT JOIN ranked r ON r.run_id = t.run_id AND place = 1
GROUP BY t.run_id
