-- uses: silver_transactions, account_history
SELECT tx_id, account_id, client_id, amount, tx_type, ts,
       (SELECT coalesce(
                   max(e.valid_to::DATE) FILTER (e.status IS DISTINCT FROM 'blocked'),
                   arg_min_null(e.valid_from, e.valid_to)
               )
        FROM account_history e WHERE e.account_id = h.account_id AND e.valid_to <= h.valid_to) AS blocked_since
FROM silver_transactions t JOIN account_history h USING (account_id)
WHERE t.status = 'completed' AND h.status = 'blocked'
  AND (valid_from IS NULL OR valid_from <= ts::DATE) AND valid_to::DATE > ts::DATE
