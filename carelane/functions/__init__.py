"""Column expression helpers that accept a ``Column``, a column name or a SQL expression."""
