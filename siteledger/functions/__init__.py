"""Column expressions, ordered lists, size-checked lookups and one-row folds shared by the jobs."""
