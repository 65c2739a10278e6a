"""Jobs: each reads the input tables from a folder, composes operators, writes its outputs
and returns its result as a DataFrame. SQL beside a job states its result for tests."""
