SELECT grid_id, zone_name, model_role, version_id, model_name, model_version, alpha, model_alias FROM champion_models
