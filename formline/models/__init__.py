"""Model training, calibration, tuning and explainability built on ``pyspark.ml``."""
