"""DataFrame-to-DataFrame operators: preferences, co-occurrence, scoring, ranking, text."""
