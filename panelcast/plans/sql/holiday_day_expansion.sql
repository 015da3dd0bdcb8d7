-- One row per holiday and affected day.
SELECT holiday, ds, CAST(o AS INTEGER) AS "offset", ds + CAST(o AS INTEGER) AS day
FROM holiday_calendar, LATERAL (SELECT unnest(generate_series(lower_window, upper_window)) AS o) g
