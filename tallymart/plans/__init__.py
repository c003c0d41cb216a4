"""Load plans: the jobs that read sources, apply operators and write the warehouse layers."""
