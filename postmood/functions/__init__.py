"""Column-level functions: text cleaning, tokenising and rendering."""
