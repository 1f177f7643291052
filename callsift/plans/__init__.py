"""End-to-end batch jobs that chain operators, persist outputs and record decisions."""
