-- uses: silver_layer_load, gold_layer_build
SELECT unnest(['bronze', 'silver']) AS layer, table_name, unnest([bronze_rows, silver_rows]) AS row_count
FROM silver_layer_load
UNION ALL
SELECT 'gold', mart, row_count FROM gold_layer_build
