"""Reusable distributed building blocks: ranking, ordered concatenation,
seeded sampling and numbering, and size-checked broadcasts."""
