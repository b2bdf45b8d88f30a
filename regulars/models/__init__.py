"""Random-forest tuning, shard training, pooling and scoring with MLlib."""
