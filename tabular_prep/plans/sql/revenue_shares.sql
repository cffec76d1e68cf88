-- Federal and local revenue shares of total revenue per finance row.
SELECT PRIMARY_KEY, LOADED_AT, CAST(TFEDREV AS DOUBLE) / NULLIF(CAST(TOTALREV AS DOUBLE), 0) AS FEDREV_prop,
       CAST(TLOCREV AS DOUBLE) / NULLIF(CAST(TOTALREV AS DOUBLE), 0) AS TLOCREV_prop FROM finance_districts
