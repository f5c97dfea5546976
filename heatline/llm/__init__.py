"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` holds the jobs that apply
them to a data folder's tables.
"""
