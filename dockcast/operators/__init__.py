"""DataFrame transformations used by jobs. Each takes DataFrames and returns one without publishing any output."""
