"""Data quality models: suggested corrections, volume forecasts and file anomaly detection."""
