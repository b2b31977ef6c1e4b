"""Analytical reports over the rental tables, returned as DataFrames."""
