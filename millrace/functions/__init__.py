"""Column expressions: pure ``Column -> Column`` building blocks, evaluated inside Spark."""
