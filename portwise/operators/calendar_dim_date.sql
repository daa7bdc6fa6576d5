-- The calendar of 2022-2024 with US, Spanish and Italian public holidays, written independently for
-- DuckDB. Holiday names of one day are listed once each, in US, ES, IT order, joined by ' | '.
WITH days AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), years AS (SELECT y FROM range(2022, 2025) t(y)),
fixed(country_rank, m, d, name) AS (VALUES
    (1, 1, 1, 'New Year''s Day'), (1, 7, 4, 'Independence Day'), (1, 11, 11, 'Veterans Day'),
    (1, 12, 25, 'Christmas Day'),
    (2, 1, 1, 'Año Nuevo'), (2, 1, 6, 'Epifanía del Señor'), (2, 3, 19, 'San José (aprox.)'),
    (2, 5, 1, 'Fiesta del Trabajo'), (2, 8, 15, 'Asunción de la Virgen'), (2, 10, 12, 'Fiesta Nacional de España'),
    (2, 11, 1, 'Todos los Santos'), (2, 12, 6, 'Día de la Constitución'), (2, 12, 8, 'Inmaculada Concepción'),
    (2, 12, 25, 'Navidad'),
    (3, 1, 1, 'Capodanno'), (3, 1, 6, 'Epifania'), (3, 4, 25, 'Festa della Liberazione'),
    (3, 5, 1, 'Festa dei Lavoratori'), (3, 6, 2, 'Festa della Repubblica'), (3, 8, 15, 'Ferragosto'),
    (3, 11, 1, 'Ognissanti'), (3, 12, 8, 'Immacolata Concezione'), (3, 12, 25, 'Natale'), (3, 12, 26, 'Santo Stefano'),
    (3, 9, 19, 'San Gennaro (Naples patron)')
), floating(country_rank, m, iso_weekday, n, name) AS (VALUES
    (1, 1, 1, 3, 'Martin Luther King Jr. Day'), (1, 2, 1, 3, 'Presidents'' Day'), (1, 5, 1, -1, 'Memorial Day'),
    (1, 9, 1, 1, 'Labor Day'), (1, 11, 4, 4, 'Thanksgiving Day')
), holidays AS (
    SELECT country_rank, make_date(y, m, d) AS full_date, name FROM fixed, years
    UNION ALL
    SELECT country_rank,
           CASE WHEN n > 0
                THEN CAST(make_date(y, m, 1) + to_days(CAST((iso_weekday - isodow(make_date(y, m, 1)) + 7) % 7 + 7 * (n - 1) AS INTEGER)) AS DATE)
                ELSE CAST(last_day(make_date(y, m, 1)) - to_days(CAST((isodow(last_day(make_date(y, m, 1))) - iso_weekday + 7) % 7 AS INTEGER)) AS DATE)
           END,
           name
    FROM floating, years
), named AS (
    SELECT full_date, string_agg(name, ' | ' ORDER BY first_rank, name) AS holiday_name
    FROM (SELECT full_date, name, min(country_rank) AS first_rank FROM holidays GROUP BY full_date, name)
    GROUP BY full_date
)
SELECT CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER) AS date_key, d.full_date, year(d.full_date) AS year,
       quarter(d.full_date) AS quarter, month(d.full_date) AS month, monthname(d.full_date) AS month_name,
       weekofyear(d.full_date) AS week_of_year, day(d.full_date) AS day_of_month, isodow(d.full_date) AS day_of_week,
       dayname(d.full_date) AS day_name, CASE WHEN isodow(d.full_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       year(d.full_date) + CASE WHEN month(d.full_date) >= 10 THEN 1 ELSE 0 END AS fiscal_year,
       quarter(d.full_date) AS fiscal_quarter, CASE WHEN n.full_date IS NULL THEN 0 ELSE 1 END AS is_public_holiday,
       coalesce(n.holiday_name, '') AS holiday_name,
       CASE WHEN month(d.full_date) IN (12, 1, 2) THEN 'Winter' WHEN month(d.full_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d.full_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season_name
FROM days d LEFT JOIN named n ON n.full_date = d.full_date
