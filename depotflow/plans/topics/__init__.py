"""Topic-level jobs: replay, schema drift and offset gap detection, batch auditing and routing."""
