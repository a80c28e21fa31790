"""Column builders: scalar expressions that stay inside Spark's generated code."""
