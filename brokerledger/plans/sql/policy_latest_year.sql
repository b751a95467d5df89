-- Highest policy year and movement count per product line and policy of the credit movements.
SELECT idmodalidad, num_poliza,
       max(CASE WHEN regexp_full_match(num_anualidad, '[0-9]+') THEN TRY_CAST(num_anualidad AS INTEGER) END) AS latest_year,
       count(*) AS movements
FROM credit_movements GROUP BY idmodalidad, num_poliza
