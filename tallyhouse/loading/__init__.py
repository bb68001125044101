"""Load raw exports and change feeds into the six tables of the sales model."""
