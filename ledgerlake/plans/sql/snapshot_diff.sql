-- uses: silver_clients, extracted_clients
SELECT client_id,
       CASE WHEN o.client_id IS NULL THEN 'added' WHEN n.client_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.full_name AS old_full_name, n.full_name AS new_full_name, o.city AS old_city, n.city AS new_city,
       o.segment AS old_segment, n.segment AS new_segment, o.reg_date AS old_reg_date, n.reg_date AS new_reg_date
FROM silver_clients o
FULL JOIN (
    SELECT * FROM (
        SELECT client_id, full_name, trim(city, ' ') AS city, segment,
               TRY_CAST(regexp_extract(reg_date, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d))\s*$', 1) AS DATE) AS reg_date
        FROM extracted_clients
        WHERE client_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY full_name, city, segment, reg_date) = 1
) n USING (client_id)
WHERE (o.client_id, o.full_name, o.city, o.segment, o.reg_date)
      IS DISTINCT FROM (n.client_id, n.full_name, n.city, n.segment, n.reg_date)
