"""Pipeline stages from CSV files to alerts: Bronze, Silver, Gold, training, scoring and audit."""
