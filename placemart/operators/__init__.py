"""DataFrame transformations. They persist nothing except checkpoints."""
