"""DataFrame transformations. None of them writes output or starts a streaming query."""
