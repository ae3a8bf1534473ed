"""DataFrame-to-DataFrame transforms: text statistics, regional means, messages, windows, schemas."""
