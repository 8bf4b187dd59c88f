"""Jobs composed from the operators: the clean table, its views, reports and merges."""
