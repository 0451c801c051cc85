-- The whole registry row of each model's highest version.
SELECT *, version_text::INT AS model_version, 'champion' AS model_alias
FROM model_versions
QUALIFY row_number() OVER (PARTITION BY grid_id, zone_name, model_role ORDER BY model_version DESC, version_id DESC) = 1
