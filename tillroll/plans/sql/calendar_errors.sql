SELECT date_id,
       if(day IS NULL, 'date_id', concat_ws(',',
           if(yearmonth <> year(day) * 100 + month(day), 'yearmonth', NULL),
           if(the_year <> year(day), 'the_year', NULL),
           if(the_month <> month(day), 'the_month', NULL),
           if(the_day <> day(day), 'the_day', NULL),
           if(the_weekday <> isodow(day), 'the_weekday', NULL),
           if(the_week <> week(day), 'the_week', NULL),
           if(the_quarter <> quarter(day), 'the_quarter', NULL),
           if(the_period <> least((day(day) + 9) // 10, 3), 'the_period', NULL),
           if(half_month <> if(day(day) <= 15, 1, 2), 'half_month', NULL)
       )) AS wrong_fields
FROM calendar
WHERE wrong_fields <> ''
