-- uses: facts
WITH calendar AS (
    SELECT city, unnest((SELECT generate_series(min(dt), max(dt), INTERVAL 1 DAY) FROM facts))::DATE AS dt
    FROM (SELECT DISTINCT city FROM facts WHERE dt IS NOT NULL)
), daily AS (
    SELECT c.city, c.dt, coalesce(sum(money), 0) AS money
    FROM calendar c LEFT JOIN facts f ON f.dt = c.dt AND f.city IS NOT DISTINCT FROM c.city
    GROUP BY ALL
)
SELECT city, dt, round(money, 2)::DOUBLE AS revenue,
       round(sum(money) OVER (PARTITION BY city ORDER BY dt ROWS 6 PRECEDING), 2)::DOUBLE AS revenue_7d,
       round(sum(money) OVER (PARTITION BY city, date_trunc('month', dt) ORDER BY dt), 2)::DOUBLE AS revenue_mtd,
       round(lag(money, 7) OVER (PARTITION BY city ORDER BY dt), 2)::DOUBLE AS revenue_week_before
FROM daily
