"""Profile, clean, validate and monitor the feed."""
