-- uses: silver_clients, facts
SELECT cohort, month_start, cohort_size, count(DISTINCT client_id) AS active_clients,
       active_clients / cohort_size AS active_share, round(sum(money), 2)::DOUBLE AS revenue
FROM facts
JOIN (
    SELECT client_id, date_trunc('quarter', reg_date)::DATE AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM silver_clients
) USING (client_id)
WHERE ts IS NOT NULL
GROUP BY cohort, month_start, cohort_size
