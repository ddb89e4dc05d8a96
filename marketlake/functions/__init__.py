"""Column-expression helpers.  Everything here builds JVM-side expressions, so
callers stay inside whole-stage codegen; nothing runs Python per row."""
