"""Domain jobs: features, reports, sequences and embeddings, models and
baskets, training-example export and collaborative filtering."""
