SELECT order_number, location_id, date_id,
       CASE WHEN date_id IS NULL THEN 'null_date'
            WHEN day IS NULL THEN 'bad_date'
            ELSE 'not_in_calendar' END AS reason
FROM headers ANTI JOIN calendar USING (day)
