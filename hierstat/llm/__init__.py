"""Preparation of text corpora for language-model training: filters, duplicates, scans, classifiers and tokens.

Each module holds one operator, which takes and returns DataFrames, and the job that applies it to a folder of tables.
"""
