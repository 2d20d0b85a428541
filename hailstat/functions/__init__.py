"""Column-level functions: cleaning, calendar keys, formatting, containers, the normal CDF."""
