"""Column expressions. They use only built-in Spark functions, so no row passes through Python."""
