"""Column-level helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time."""
