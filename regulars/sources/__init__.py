"""Readers for the order, label and landed-file tables, and the CSV sinks."""
