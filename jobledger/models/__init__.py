"""Spark MLlib models. Each job trains and saves a model, then reloads it for scoring."""
