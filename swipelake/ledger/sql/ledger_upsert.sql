WITH inserted AS (
    SELECT job_id, job_name, status, raw_path, NULL AS processed_path, event_time AS created_at,
           event_time AS updated_at, NULL AS error_message, event_seq AS born
    FROM job_events
    WHERE status = 'CREATED' AND job_id NOT IN (SELECT job_id FROM job_ledger)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_seq) = 1
), jobs AS (
    SELECT *, NULL AS born FROM job_ledger UNION ALL BY NAME SELECT * FROM inserted
), updates AS (
    SELECT e.*
    FROM job_events e JOIN jobs j USING (job_id)
    WHERE e.status <> 'CREATED' AND (j.born IS NULL OR e.event_seq > j.born)
), last_update AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_seq DESC) = 1
), last_output AS (
    SELECT * FROM updates
    WHERE processed_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_seq DESC) = 1
)
SELECT job_id, j.job_name, coalesce(u.status, j.status) AS status, j.raw_path,
       coalesce(o.processed_path, j.processed_path) AS processed_path, j.created_at,
       if(u.event_seq IS NULL, j.updated_at, u.event_time) AS updated_at,
       if(u.event_seq IS NULL, j.error_message, u.error_message) AS error_message
FROM jobs j LEFT JOIN last_update u USING (job_id) LEFT JOIN last_output o USING (job_id)
