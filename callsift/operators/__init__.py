"""DataFrame transformations and model-fitting operators."""
