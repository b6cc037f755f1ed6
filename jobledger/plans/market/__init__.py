"""Market reports on employers, skills and pay across all saved jobs."""
