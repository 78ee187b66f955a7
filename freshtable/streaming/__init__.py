"""Streaming: change topics as streams, stateful batching and continuous refresh."""
