"""Batch jobs. Each takes a SparkSession and an input directory, publishes its outputs and returns its result."""
