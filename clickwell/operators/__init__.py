"""DataFrame-to-DataFrame operators: merges, numbering, staging, checks, reports."""
