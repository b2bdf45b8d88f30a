"""Preparation of text corpora for language-model training: deduplication at
several grains, quality rules, sharding, chat formatting, mixing and packing.

Operators take and return DataFrames; ``jobs`` applies them to a folder of
tables.  Texts are split into words at ASCII white space throughout.
"""
