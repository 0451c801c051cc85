SELECT grid_id, zone_name,
    coalesce(format('{:,.2f} MW', current_demand_mw), 'N/A') AS current_text,
    coalesce(format('{:,.2f} MW', predicted_demand_mw), 'N/A') AS predicted_text,
    coalesce(format('{:,.2f} MW', change_mw), 'N/A') AS change_text,
    coalesce(format('{:,.2f}%', change_percent), 'N/A') AS change_percent_text,
    CASE WHEN change_mw >= 0 THEN 'Increase' WHEN change_mw < 0 THEN 'Decrease' ELSE 'N/A' END AS direction
FROM configured_series LEFT JOIN serve_latest_forecast USING (grid_id, zone_name)
