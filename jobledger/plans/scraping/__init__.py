"""Jobs that parse captured pages into listings and merged job records, exposing each intermediate stage."""
