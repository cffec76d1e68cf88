"""DataFrame-to-DataFrame building blocks: relational steps, profiling,
cleaning, sampling, versioning, features, models and metrics."""
