"""Streaming jobs that update results as files arrive, with exactly-once recovery on restart."""
