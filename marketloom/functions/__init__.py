"""Native column expressions evaluated entirely in the JVM."""
