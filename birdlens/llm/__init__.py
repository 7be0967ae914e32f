"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames and the job that applies it to a
data folder: language identification, exact and near de-duplication, toxicity
scoring, personal-data spans, web-page text extraction, source mixing, sequence
packing, token-id files and embedding near-duplicates.
"""
