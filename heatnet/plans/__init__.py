"""Job plans: network build, zones, failure traces, features, reports, audits."""
