"""DataFrame -> DataFrame operators: validation, acceptance, merging, keys, checks."""
