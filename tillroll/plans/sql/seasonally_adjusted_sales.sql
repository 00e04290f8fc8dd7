WITH traded AS (
    SELECT location_id, year(day) * 12 + month(day) - 1 AS month, sum(money) AS money
    FROM sales WHERE location_id IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT location_id, month, coalesce(money, 0) AS money
    FROM (
        SELECT location_id, unnest(range(min(month), max(month) + 1)) AS month
        FROM traded GROUP BY location_id
    ) LEFT JOIN traded USING (location_id, month)
),
trends AS (
    SELECT m.location_id, m.month, m.month % 12 AS season, m.money::DOUBLE AS amount,
           if(count(*) = 13, sum(n.money * if(abs(n.month - m.month) = 6, 1, 2))::DOUBLE / 24, NULL) AS trend
    FROM months m JOIN months n ON n.location_id = m.location_id AND abs(n.month - m.month) <= 6
    GROUP BY m.location_id, m.month, m.money
),
ratios AS (
    SELECT location_id, season, avg(amount / trend) AS ratio FROM trends WHERE trend > 0 GROUP BY ALL
),
factors AS (
    SELECT location_id, season, ratio / avg(ratio) OVER (PARTITION BY location_id) AS seasonal_factor
    FROM ratios
    QUALIFY count_if(ratio > 0) OVER (PARTITION BY location_id) = 12
)
SELECT location_id, (month // 12 * 100 + season + 1)::INTEGER AS yearmonth, amount, trend,
       seasonal_factor, amount / seasonal_factor AS adjusted_amount
FROM trends LEFT JOIN factors USING (location_id, season)
