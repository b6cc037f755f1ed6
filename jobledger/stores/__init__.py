"""Stores that persist outputs between runs and keep them consistent across restarts."""
