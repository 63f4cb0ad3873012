-- uses: vehicle
-- A seventh decimal of exactly 5 goes away from zero, as it does when the number is read as text.
SELECT
    seq,
    latitude,
    longitude,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN format(
        '({}, {})',
        regexp_replace(latitude::VARCHAR::DECIMAL(30, 20)::DECIMAL(9, 6)::VARCHAR, '(\.\d+?)0*$', '\1'),
        regexp_replace(longitude::VARCHAR::DECIMAL(30, 20)::DECIMAL(9, 6)::VARCHAR, '(\.\d+?)0*$', '\1')
    ) END AS location_text
FROM vehicle
