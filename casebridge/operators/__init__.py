"""DataFrame-to-DataFrame transformations that never mutate their inputs or depend on storage paths."""
