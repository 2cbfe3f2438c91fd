-- uses: facts
SELECT client_id, full_name, city, round(sum(money), 2)::DOUBLE AS revenue FROM facts GROUP BY ALL
