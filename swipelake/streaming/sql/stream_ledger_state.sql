SELECT job_id, event_seq AS last_seq, status,
       last_value(e.processed_path IGNORE NULLS)
           OVER (PARTITION BY job_id ORDER BY event_seq) AS processed_path,
       error_message, event_time AS updated_at, count(*) OVER (PARTITION BY job_id) AS event_count
FROM (SELECT DISTINCT * FROM job_events) e
QUALIFY event_seq = max(event_seq) OVER (PARTITION BY job_id)
