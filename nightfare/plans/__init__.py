"""The nightly pricing run, and the jobs that load and maintain its tables."""
