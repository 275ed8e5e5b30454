"""End-to-end batch jobs that validate inputs, combine operators and models, and publish outputs."""
