"""Jobs: one function per query, taking the session and the folder of input tables."""
