"""End-to-end batch jobs that read input, run analyses and write the results."""
