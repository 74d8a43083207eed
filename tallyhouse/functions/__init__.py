"""Column expressions for money, dates, text and conditional logic. All run natively in the JVM."""
