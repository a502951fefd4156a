"""DataFrame operators: each takes and returns a DataFrame, with keys and columns as arguments."""
