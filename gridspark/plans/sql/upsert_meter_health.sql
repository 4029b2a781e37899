-- The merged table must equal a full rebuild.
{fct_meter_health}
