"""DataFrame transformations. Functions that take `bars` accept the raw feed."""
