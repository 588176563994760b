"""Reading raw tables and writing core, mart and score tables."""
