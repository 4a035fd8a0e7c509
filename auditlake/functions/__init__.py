"""Column-expression helpers: path segments and lenient JSON value typing."""
