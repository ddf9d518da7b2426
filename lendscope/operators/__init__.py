"""DataFrame-in, DataFrame-out operators for the lending portfolio."""
