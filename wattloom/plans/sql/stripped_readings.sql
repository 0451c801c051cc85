-- The raw readings with white space removed around the zone name.
SELECT * REPLACE (regexp_replace(zone_name, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g') AS zone_name)
FROM demand_readings
