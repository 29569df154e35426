"""Column expressions for timestamps, intents and text. All of them run in the JVM."""
