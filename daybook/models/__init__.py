"""Models trained on the stored data, using Spark for feature engineering and MLlib for fitting where needed."""
