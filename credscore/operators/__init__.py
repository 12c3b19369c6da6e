"""DataFrame operators: latest filings, profile assembly, frequencies, rules, scoring and ranks."""
