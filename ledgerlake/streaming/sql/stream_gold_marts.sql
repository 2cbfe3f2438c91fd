-- uses: mart_rows
-- The stream must end where the batch build does.
SELECT * FROM mart_rows
