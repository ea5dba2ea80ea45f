"""Column expressions that use only Spark SQL built-ins and return null on invalid input."""
