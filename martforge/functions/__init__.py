"""Column expressions: time rendering, text cleaning, surrogate keys, load stamps."""
