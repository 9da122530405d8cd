"""Sensor readings, component wear and failure-risk jobs on Spark."""
