"""DataFrame-to-DataFrame operators: enrichment, shortlists and reports."""
