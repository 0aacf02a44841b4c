"""End-to-end jobs: validate the input, quarantine invalid rows, rank, and write the results."""
