"""Column expressions that use only built-in Spark functions, so they run within whole-stage codegen."""
