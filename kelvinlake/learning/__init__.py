"""MLlib models trained on sensor readings."""
