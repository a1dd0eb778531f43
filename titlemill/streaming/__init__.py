"""Streaming jobs that update tables as files and rows arrive. All of them can be stopped and restarted."""
