"""ML models for ride data. Each is trained on historical data and persisted, and scoring uses the persisted model."""
