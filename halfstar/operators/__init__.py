"""DataFrame transformations that prepare, split and summarise ratings."""
