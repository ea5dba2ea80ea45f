"""DataFrame transformations for trip records: checks, summaries, repairs and reports."""
