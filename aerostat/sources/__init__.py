"""Inputs and outputs: table readers, the landing folder and the Parquet store."""
