SELECT office_id, wh_id, open_date, isdeleted, entry FROM {{places_with_open_dates}}
