"""Models trained on transactions: fraud scoring, peer groups, forecasting and anomaly detection."""
