"""DataFrame-to-DataFrame operators: cleaning, quality audits, encodings, statistics, coverage."""
