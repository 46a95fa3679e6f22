"""End-to-end jobs. Each writes named tables under an output directory, overwriting those of a previous run."""
