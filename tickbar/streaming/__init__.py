"""Structured Streaming jobs: scoring the bar topic, publishing the latest
bars, keeping minute bars and serving tables up to date."""
