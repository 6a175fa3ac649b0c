"""Containers and the items in them: publishing, contents and tracing."""
