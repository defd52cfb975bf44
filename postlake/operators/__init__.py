"""DataFrame-to-DataFrame operators: data lake transformations and their skew-safe building blocks."""
