"""Column expressions made of built-in functions. Arguments are column names or SQL expressions."""
