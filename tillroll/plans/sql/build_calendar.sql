WITH days AS (
    SELECT unnest(range(opening, opening + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT date_trunc('year', day) AS opening FROM headers)
)
SELECT d::VARCHAR AS date_id, (year(d) * 100 + month(d))::INTEGER AS yearmonth,
       year(d)::INTEGER AS the_year, month(d)::INTEGER AS the_month, day(d)::INTEGER AS the_day,
       isodow(d)::INTEGER AS the_weekday, week(d)::INTEGER AS the_week,
       quarter(d)::INTEGER AS the_quarter, least((day(d) + 9) // 10, 3)::INTEGER AS the_period,
       if(day(d) <= 15, 1, 2) AS half_month
FROM days
