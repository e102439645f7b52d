"""Where job results go: keyed and append tables, message and text outputs, JDBC."""
