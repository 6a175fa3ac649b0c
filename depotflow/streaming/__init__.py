"""Building blocks for streaming jobs that can stop and resume at any point."""
