"""Pure column expressions that run in the JVM and do not depend on session settings."""
