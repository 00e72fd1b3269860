"""Inputs and outputs: parquet tables with fixed schemas, delimited-text readers, line writers."""
