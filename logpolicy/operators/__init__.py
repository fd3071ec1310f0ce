"""DataFrame operators of the workflow: prepare, profile, propensity, candidates,
examples, export, evaluate, features and learn."""
