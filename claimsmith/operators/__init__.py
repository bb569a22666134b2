"""DataFrame -> DataFrame transforms: cleaning, staging, marts, merges, history, checks, reports."""
