"""Conversion jobs that compose operators into stages that read and write tables.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
tables take an ``output`` directory and fall back to scratch space if it is omitted.
"""
