-- Raw payment-denial spellings with row counts and resulting flag.
SELECT payment_denial AS raw_value, COUNT(*) AS rows, (CASE WHEN upper(payment_denial) IN ('Y', 'YES', 'TRUE', '1') THEN 1 ELSE 0 END) AS flag
FROM penalties GROUP BY payment_denial
