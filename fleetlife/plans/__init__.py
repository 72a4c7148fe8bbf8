"""Physical-plan helpers: skew-safe per-engine ordered work and stable numbering."""
