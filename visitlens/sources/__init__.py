"""Inputs and outputs: Parquet tables, delivered text files, the rule file, tab-separated text."""
