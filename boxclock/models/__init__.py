"""Prediction and projection models trained on warehouse data. All training uses Spark aggregations or MLlib."""
