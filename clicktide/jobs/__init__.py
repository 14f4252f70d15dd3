"""End-to-end batch jobs that process input data and write the results."""
