"""Jobs bound to the eight retail tables: each takes (spark, tables_dir) and returns a DataFrame."""
