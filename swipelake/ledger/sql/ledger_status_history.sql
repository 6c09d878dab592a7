WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_seq)
              - row_number() OVER (PARTITION BY job_id, status ORDER BY event_seq) AS run
    FROM (SELECT DISTINCT * FROM job_events)
), runs AS (
    SELECT job_id, min(event_seq) AS first_seq, status, count(*) AS event_count,
           first(event_time ORDER BY event_seq) AS valid_from
    FROM numbered
    GROUP BY job_id, status, run
)
SELECT *, lead(valid_from) OVER job AS valid_to, lead(first_seq) OVER job IS NULL AS is_current
FROM runs
WINDOW job AS (PARTITION BY job_id ORDER BY first_seq)
