"""Jobs that chain operators and persist the results. Every job is safe to rerun after an interruption."""
