WITH counted AS (
    SELECT money, order_number IN (SELECT order_number FROM headers) AS has_header,
           (SELECT count(*) FROM headers h JOIN calendar USING (day)
            WHERE h.order_number = l.order_number) AS n
    FROM valued_lines l
)
SELECT CASE WHEN has_header IS NOT TRUE THEN 'no_header'
            WHEN n = 0 THEN 'not_dated'
            WHEN n = 1 THEN 'once'
            ELSE 'multiplied' END AS status,
       count(*) AS source_lines, sum(money)::DOUBLE AS source_amount,
       sum(n)::BIGINT AS fact_lines, sum(money * n)::DOUBLE AS fact_amount
FROM counted
GROUP BY ALL
