-- Accounts by the week of their first ride, and how many of them rode in each later week.
WITH w AS (
    SELECT DISTINCT account_id, CAST(date_trunc('week', created_utc + INTERVAL 3 HOUR) AS DATE) AS week
    FROM rides WHERE account_id IS NOT NULL AND created_utc IS NOT NULL
),
c AS (SELECT account_id, min(week) AS cohort_week FROM w GROUP BY account_id),
g AS (
    SELECT cohort_week, count(*) AS riders, unnest(range(0, CAST(((SELECT max(week) FROM w) - cohort_week) // 7 + 1 AS BIGINT))) AS week_no
    FROM c GROUP BY cohort_week
)
SELECT g.cohort_week, CAST(g.week_no AS INTEGER) AS week_no, g.riders, count(w.week) AS active, count(w.week) / g.riders AS retention
FROM g LEFT JOIN (SELECT cohort_week, week FROM w JOIN c USING (account_id)) AS w
  ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + CAST(7 * g.week_no AS INTEGER)
GROUP BY g.cohort_week, g.week_no, g.riders
