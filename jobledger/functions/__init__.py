"""Pure row-level column expressions, evaluated in the JVM except for HTML text extraction."""
