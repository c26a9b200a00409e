"""Statistical and ML models. Prediction jobs train only on data from before their ``cutoff``."""
