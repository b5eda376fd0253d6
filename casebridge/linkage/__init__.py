"""Record linkage: match related records whose IDs or spellings differ."""
