-- Cargo with NULL measures as 0, weight per TEU, value tier, family, calendar flags, the call's
-- band and port region; written independently for DuckDB.
WITH calendar AS (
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
), staged AS (
    SELECT c.port_call_id, c.date_key, c.port_key, c.terminal_key, c.vessel_key, c.carrier_key, c.ship_size_class_key,
           c.route_key, c.arrival_datetime, c.berth_datetime, c.departure_datetime,
           coalesce(c.berth_waiting_hours, 0) AS berth_waiting_hours, coalesce(c.at_berth_hours, 0) AS at_berth_hours,
           coalesce(c.turnaround_hours, 0) AS turnaround_hours, coalesce(c.crane_moves_total, 0) AS crane_moves_total,
           coalesce(c.is_delayed, 0) AS is_delayed, coalesce(c.delay_hours, 0) AS delay_hours, c.year, c.month,
           d.is_weekend, d.is_public_holiday, d.season_name, p.region AS port_region
    FROM fact_port_calls c JOIN calendar d ON d.date_key = c.date_key JOIN dim_port p ON p.port_key = c.port_key
), banded AS (
    SELECT *,
           CASE WHEN turnaround_hours < 24 THEN 1 WHEN turnaround_hours < 48 THEN 2 WHEN turnaround_hours < 72 THEN 3
                ELSE 4 END AS turnaround_band_id,
           CASE WHEN turnaround_hours < 24 THEN 'Fast (<24h)' WHEN turnaround_hours < 48 THEN 'Normal (24-48h)'
                WHEN turnaround_hours < 72 THEN 'Slow (48-72h)' ELSE 'Very Slow (>72h)' END AS turnaround_band,
           CASE WHEN at_berth_hours > 0
                THEN sign(crane_moves_total) * ((2 * 10000 * abs(crane_moves_total) + CAST(at_berth_hours * 100 AS BIGINT))
                     // (2 * CAST(at_berth_hours * 100 AS BIGINT))) / 100.0 END AS crane_moves_per_hour,
           CASE WHEN berth_waiting_hours = 0 THEN 'No Wait' WHEN berth_waiting_hours <= 6 THEN 'Short (<6h)'
                WHEN berth_waiting_hours <= 24 THEN 'Medium (6-24h)' ELSE 'Long (>24h)' END AS waiting_band
    FROM staged
)
SELECT m.cargo_movement_id, m.port_call_id, m.date_key, m.port_key, m.cargo_type_key, m.direction_key, m.route_key,
       coalesce(m.teu_count, 0) AS teu_count, coalesce(m.weight_tonnes, 0) AS weight_tonnes,
       coalesce(m.unit_count, 0) AS unit_count, coalesce(m.cargo_value_usd, 0) AS cargo_value_usd,
       coalesce(m.is_hazardous, 0) AS is_hazardous,
       CASE WHEN coalesce(m.teu_count, 0) <> 0
            THEN sign(CAST(coalesce(m.weight_tonnes, 0) * 100 AS BIGINT)) * sign(m.teu_count)
                 * ((2 * abs(CAST(coalesce(m.weight_tonnes, 0) * 100 AS BIGINT)) + abs(m.teu_count))
                    // (2 * abs(m.teu_count))) / 100.0 END AS tonnes_per_teu,
       CASE WHEN coalesce(m.cargo_value_usd, 0) >= 10000000 THEN 'High Value (≥$10M)'
            WHEN coalesce(m.cargo_value_usd, 0) >= 1000000 THEN 'Medium Value ($1M–$10M)'
            WHEN coalesce(m.cargo_value_usd, 0) >= 100000 THEN 'Standard ($100k–$1M)' ELSE 'Low Value (<$100k)' END
           AS cargo_value_tier,
       CASE m.cargo_type_key WHEN 1 THEN 'Container' WHEN 2 THEN 'Container' WHEN 3 THEN 'Reefer' WHEN 4 THEN 'Dry Bulk'
            WHEN 5 THEN 'Liquid Bulk' WHEN 6 THEN 'RoRo' WHEN 7 THEN 'Break Bulk' WHEN 8 THEN 'Hazardous' ELSE 'Other' END
           AS cargo_family,
       d.is_weekend, d.is_public_holiday, d.season_name, b.turnaround_band, p.region AS port_region,
       m.terminal_key, m.vessel_key, m.carrier_key, m.country_key, m.incoterm_key, m.ship_size_class_key
FROM fact_cargo_movements m
JOIN calendar d ON d.date_key = m.date_key
JOIN dim_port p ON p.port_key = m.port_key
JOIN banded b ON b.port_call_id = m.port_call_id
