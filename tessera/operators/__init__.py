"""DataFrame-to-DataFrame steps. Each takes and returns a lazy DataFrame."""
