"""DataFrame transformations that reconstruct order books, compute metrics and serve the results."""
