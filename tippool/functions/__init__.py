"""Column expressions for text, money, hours and clock times. All of them run in the JVM."""
