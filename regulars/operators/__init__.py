"""DataFrame-to-DataFrame operators: cleaning, enrichment, per-customer
aggregation, exploration, profiling, selection, sampling and metrics."""
