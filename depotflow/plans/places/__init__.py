"""Storage places and offices: messages, enrichment and the office dimension."""
