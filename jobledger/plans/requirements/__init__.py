"""Extract core requirements from job descriptions using a language model or rules."""
