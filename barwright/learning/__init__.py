"""Models trained on stored bars: factors, risk profiles, forecasts, regimes and anomalies."""
