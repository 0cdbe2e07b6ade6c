"""A two-label network with wide, deep and self-attention branches that feed one tower per label."""
