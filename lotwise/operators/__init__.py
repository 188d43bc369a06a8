"""DataFrame transformations for cleaning, validation, modelling and per-batch metrics."""
