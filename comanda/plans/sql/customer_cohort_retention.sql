WITH placed AS (
    SELECT correo, costo, date_trunc('week', created_at)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY correo) AS cohort_week
    FROM timed_orders
    WHERE correo <> '' AND created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT correo) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT correo) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(costo), 0) AS revenue
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, order_week, cohort_size
