"""DataFrame-to-DataFrame operators: responses, merges, analyses, audits, titles."""
