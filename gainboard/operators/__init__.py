"""DataFrame operators shared by the jobs, parameterized by keys, sort order and measures."""
