"""Batch jobs and analyses. Each query takes a SparkSession and the directory containing the input tables."""
