"""Readers: the survey export, uploaded delimited files, workbooks and Stata files."""
