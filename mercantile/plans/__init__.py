"""Jobs: each one reads a folder of raw tables and returns or writes its result."""
