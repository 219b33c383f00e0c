"""General DataFrame operators that know no sales column names."""
