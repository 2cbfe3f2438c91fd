-- uses: revenue_by_segment
SELECT row_number() OVER (ORDER BY total_revenue DESC, segment)::INT AS row_no, * FROM revenue_by_segment
