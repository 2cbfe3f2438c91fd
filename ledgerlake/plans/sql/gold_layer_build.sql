-- uses: mart_rows
SELECT mart, count(r.revenue) AS row_count, coalesce(sum(r.revenue::DECIMAL(38, 2)), 0)::DOUBLE AS revenue
FROM (VALUES ('revenue_by_segment'), ('top_clients'), ('daily_transactions')) marts(mart)
LEFT JOIN mart_rows r USING (mart)
GROUP BY mart
