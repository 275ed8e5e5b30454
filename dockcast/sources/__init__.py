"""Read inputs, materialize intermediate results, and publish outputs."""
