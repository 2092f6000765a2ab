"""Record streams with Structured Streaming: read, publish, consume, count."""
