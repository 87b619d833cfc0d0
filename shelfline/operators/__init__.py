"""DataFrame -> DataFrame operators: history merges, history checks, reports."""
