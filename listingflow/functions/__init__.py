"""Column expressions that use only built-in Spark functions, so none starts a Python worker."""
