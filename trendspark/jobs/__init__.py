"""Batch job entry points. Each job runs operators, publishes its output and logs a summary."""
