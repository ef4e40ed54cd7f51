"""Column expressions: exact means, UTC labels, Java number text and record layouts."""
